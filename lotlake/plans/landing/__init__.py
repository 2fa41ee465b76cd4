"""Jobs for the many small files delivered by external agencies, stored as one row per file."""
