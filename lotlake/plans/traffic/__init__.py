"""Web traffic analytics: volume, sessions and navigation paths."""
