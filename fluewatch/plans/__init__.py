"""DataFrame utilities for handling data skew in joins, windows and iterative algorithms."""
