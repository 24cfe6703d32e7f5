"""A PySpark data warehouse that links economic time series to company funding data."""
