"""Ingestion of data deliveries, uploads and corrections."""
