"""I/O for input tables, incoming CSV files, job outputs, saved models and scratch space."""
