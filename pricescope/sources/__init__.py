"""Readers and writers: Parquet tables, CSV, JSON documents, GeoJSON and JDBC."""
