"""Batch jobs that maintain stored tables. Each can safely be interrupted and rerun."""
