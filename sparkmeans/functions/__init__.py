"""Column expressions shared by the operators: cell parsing, distances, draws."""
