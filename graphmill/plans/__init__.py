"""Whole jobs: each reads a folder of tables, composes operators and writes its results."""
