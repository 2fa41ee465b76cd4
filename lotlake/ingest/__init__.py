"""Full loads of landing folder files into cleaned lake tables."""
