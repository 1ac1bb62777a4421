"""Readers: parquet input tables, topic envelopes, text and delimited files, catalog and JDBC tables."""
