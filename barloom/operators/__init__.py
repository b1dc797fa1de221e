"""The loader's DataFrame transformations and their shared helpers for handling data skew."""
