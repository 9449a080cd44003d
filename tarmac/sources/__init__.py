"""Scans and sinks: Parquet tables, CSV, JDBC and partitioned daily slices."""
