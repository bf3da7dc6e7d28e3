"""Batch jobs that read their input, apply operators and write to a given output path."""
