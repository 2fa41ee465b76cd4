"""Storing, updating, compacting and exporting the lake's tables."""
