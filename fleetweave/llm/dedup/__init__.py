"""Detect and remove near-duplicates and repeated passages."""
