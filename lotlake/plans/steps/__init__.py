"""Queries that apply each cleaning rule to a full raw feed in isolation, to inspect its effect."""
