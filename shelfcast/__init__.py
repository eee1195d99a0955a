"""Demand forecasting and sales analytics for daily retail panels, on Apache Spark."""

__version__ = "0.1.0"
