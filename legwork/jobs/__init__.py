"""Idempotent batch jobs that read sources, apply operators and write to the warehouse."""
