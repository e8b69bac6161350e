"""Column expressions shared by the operators: vectors, distances, validity."""
