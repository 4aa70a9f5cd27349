"""Data I/O: schemas, Parquet tables, CSV files, scratch space and persisted state."""
