"""Idempotent incremental loads that write only changed data to a versioned store."""
