"""Marketing: ad and campaign performance."""
