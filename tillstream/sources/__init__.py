"""Data sources: message hubs, their archives and replays, sample documents and territory lookups."""
