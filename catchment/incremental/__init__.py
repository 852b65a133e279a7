"""Incremental updates to silver tables, applied one load at a time."""
