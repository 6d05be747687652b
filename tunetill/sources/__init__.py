"""Readers and writers for archives, landing files, Parquet datasets and catalog zones."""
