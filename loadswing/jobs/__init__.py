"""Batch jobs that write result tables to an output folder. Each is safe to rerun if interrupted."""
