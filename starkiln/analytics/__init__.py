"""Analyses beyond the dashboard reports, built on the same star schema."""
