"""Feature tables, encodings and splits."""
