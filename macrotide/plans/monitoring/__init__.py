"""Operational monitoring reports built on the warehouse load log."""
