"""Data quality audits for each layer: API calls, raw files, snapshots and the serving table."""
