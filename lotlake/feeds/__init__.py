"""Raw schemas and cleaning rules for each feed."""
