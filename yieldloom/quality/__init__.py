"""Data quality checks for the ingested data and health checks for the source node."""
