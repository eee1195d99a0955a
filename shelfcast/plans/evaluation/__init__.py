"""Evaluation of saved predictions."""
