"""Readers and writers: Parquet tables, GeoJSON feeds, region, plate and wide CSV files, and JDBC."""
