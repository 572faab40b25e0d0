"""Storage-agnostic transformations that take DataFrames as input."""
