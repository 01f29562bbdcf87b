"""DataFrame transformations that build the warehouse layers, and utilities for handling skew."""
