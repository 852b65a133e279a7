"""Data I/O: schemas, CSV files, persisted layers and scratch tables."""
