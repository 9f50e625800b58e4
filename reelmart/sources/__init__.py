"""Readers for the raw inputs: Parquet tables, CSV deliveries, individual files and the cover site."""
