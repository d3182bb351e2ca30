"""Readers and writers for landed files, scanner reports, Parquet snapshots and catalog tables."""
