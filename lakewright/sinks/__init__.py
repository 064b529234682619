"""Writers for Parquet folders, catalog tables and tables updated in incremental batches."""
