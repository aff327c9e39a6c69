"""Column-level functions: labels, series identity, number formats."""
