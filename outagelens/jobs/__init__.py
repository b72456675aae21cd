"""Batch jobs that maintain output directories. Each is safe to interrupt and rerun at any point."""
