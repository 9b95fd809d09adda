"""Column expression builders that work in both batch and streaming queries."""
