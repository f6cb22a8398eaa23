"""Column expressions for texts and vectors, and the NumPy helpers that run inside tasks."""
