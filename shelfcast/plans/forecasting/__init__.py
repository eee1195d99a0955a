"""Forecasts and backtests that do not require a global model."""
