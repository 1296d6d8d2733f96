"""Input readers for Parquet feeds and directories of CSV files."""
