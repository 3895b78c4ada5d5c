"""Readers and writers for input tables, export files, published results and stored tables."""
