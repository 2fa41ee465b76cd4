"""Data quality: issues in the raw feeds and how they are handled during ingestion."""
