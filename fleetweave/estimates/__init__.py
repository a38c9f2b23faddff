"""Approximate queries with stated error bounds, for when exact results are too costly at scale."""
