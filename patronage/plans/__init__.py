"""Batch jobs that read input files, run the transformations, and write outputs and reports."""
