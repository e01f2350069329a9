"""Metrics derived from the case feed."""
