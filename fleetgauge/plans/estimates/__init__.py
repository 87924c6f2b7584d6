"""Approximation jobs that trade a small, known error for bounded memory usage."""
