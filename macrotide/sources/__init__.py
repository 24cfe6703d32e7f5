"""Readers that load source tables and files as typed DataFrames."""
