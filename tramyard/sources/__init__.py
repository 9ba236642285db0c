"""Data sources and sinks: Parquet datasets, landed files, protobuf payloads and databases."""
