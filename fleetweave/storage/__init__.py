"""Storage for intermediate results and final outputs."""
