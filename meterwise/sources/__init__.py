"""Readers and writers at the edges: landed CSV lines, Parquet tables, the catalog."""
