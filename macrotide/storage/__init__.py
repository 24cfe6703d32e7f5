"""Storage for Parquet tables, the job log and intermediate results."""
