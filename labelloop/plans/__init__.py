"""Batch jobs that combine operators with table reads and writes."""
