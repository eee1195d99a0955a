"""Jobs that train, compare and apply the global models."""
