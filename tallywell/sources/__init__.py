"""Readers and writers for Parquet tables, published results, CSV, JDBC, SQL and raw logs."""
