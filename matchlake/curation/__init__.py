"""Normalization, validation and deduplication of raw match records."""
