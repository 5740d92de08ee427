"""Readers and writers for input tables, JSON files, the store and intermediate results."""
