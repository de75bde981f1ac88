"""Column-level helpers: business time, typed values and text."""
