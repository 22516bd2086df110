"""Readers and writers: input tables, provider responses, raw JSON and stored results."""
