"""Snapshot ingestion: validation, key generation, flattening, publishing and table maintenance."""
