"""Column expressions for timestamps, reading values, row keys and emissions."""
