"""Readers and writers for manifests, delimited files, line archives, reports and Parquet tables."""
