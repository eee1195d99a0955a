"""Forecasting models: global models trained across all series and local per-series models."""
