"""Storage layer: Parquet tables with a control record for every load."""
