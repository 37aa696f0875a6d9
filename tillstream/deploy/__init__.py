"""Run jobs against live hubs, as configured in a settings file."""
