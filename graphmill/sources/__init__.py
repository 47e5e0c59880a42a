"""Readers for the text and Parquet inputs, text and Parquet sinks, and stage tables."""
