"""Data sources and sinks: table schemas, the Parquet store, CSV and chain nodes."""
