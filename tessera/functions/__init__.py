"""Column expressions, ranking helpers and NumPy kernels shared by operators."""
