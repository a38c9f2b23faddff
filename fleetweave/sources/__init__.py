"""Readers for text logs and for the fleet's Parquet tables."""
