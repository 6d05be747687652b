"""Validation and ingestion of raw lines from landing files."""
