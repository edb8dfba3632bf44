"""Input data sources and output table storage."""
