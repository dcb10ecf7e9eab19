"""Data sources and sinks: Parquet tables, landing folders and bank files."""
