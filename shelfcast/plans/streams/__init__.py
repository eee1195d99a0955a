"""Streaming jobs that run against a data folder."""
