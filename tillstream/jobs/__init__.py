"""Source-agnostic streaming jobs. Each takes its streams and tables as arguments."""
