"""Readers and writers for CSV files, topics, plain tables and keyed tables."""
