"""Data quality audits for the sales and feature tables."""
