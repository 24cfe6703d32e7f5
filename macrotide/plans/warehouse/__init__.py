"""Warehouse build, load and refresh jobs, and published view definitions."""
