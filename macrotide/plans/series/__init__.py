"""Transformations from raw observations to current readings, monthly levels and period metrics."""
