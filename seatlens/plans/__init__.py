"""Batch jobs that load, maintain and publish tables. Each is safe to rerun."""
