"""Parquet tables written by jobs: the feed store, merge-on-read tables and archives."""
