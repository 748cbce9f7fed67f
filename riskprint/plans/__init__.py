"""Batch jobs that read input paths, write their outputs and return a run report."""
