"""Brute-force, pure-Python reference implementations of the library's computations, written from their definitions."""
