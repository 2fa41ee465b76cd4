"""Readers for the source formats ingested into the lake."""
