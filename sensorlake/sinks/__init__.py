"""Writers: Parquet and CSV files by path, and catalog tables over a location."""
