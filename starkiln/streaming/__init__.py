"""Structured Streaming jobs that incrementally update tables in a versioned store.

Extracts can arrive out of order, duplicated and years late, so the jobs use no watermarks and never drop
late data. Final results are independent of batch boundaries, arrival order and restarts.
"""
