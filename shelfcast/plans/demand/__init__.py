"""Demand driver analysis."""
