"""Tokenization, sequence packing and compressed token file storage."""
