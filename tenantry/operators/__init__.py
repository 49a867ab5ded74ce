"""Relational operators shared across reports. Each takes and returns DataFrames."""
