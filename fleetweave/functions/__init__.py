"""Column expressions for log lines, addresses, ports, labels and timestamps."""
