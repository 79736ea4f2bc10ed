"""Batch jobs that write tables, models and exports to caller-specified paths."""
