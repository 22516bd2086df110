"""Batch jobs that move data between the raw, curated and serving layers.

Every job is idempotent: rerunning it after an interruption produces the same output.
"""
