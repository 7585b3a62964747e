"""Batch jobs that read input tables, apply operators and publish output tables."""
