"""Readers for the warehouse and external files, and table writers."""
