"""Data sources: landed Parquet tables, message topics and the providers' HTTP endpoints."""
