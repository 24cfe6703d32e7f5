"""Statistical and machine learning models for company and macroeconomic data."""
