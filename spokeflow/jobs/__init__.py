"""Batch jobs. Each takes paths, runs eagerly, is safe to rerun and returns a report."""
