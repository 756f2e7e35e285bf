"""Incremental ingestion of landed sales files and merges of re-delivered files."""
