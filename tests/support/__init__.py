"""Test data, pure Python reference implementations and result comparison helpers."""
