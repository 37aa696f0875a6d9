"""Models trained on purchases and views."""
