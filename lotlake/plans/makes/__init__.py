"""Cross-feed reports comparing ads, sales and posts by car make."""
