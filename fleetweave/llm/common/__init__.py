"""Shared utilities for corpus operators: task execution, array helpers and duplicate grouping."""
