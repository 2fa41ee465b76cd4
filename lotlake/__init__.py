"""Spark ingestion, maintenance and analytics jobs for an online car seller's data lake."""
