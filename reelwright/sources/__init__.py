"""Reading raw sources and writing tables."""
