"""Readers and writers for input tables, delivered CSV files, stored tables and scratch space."""
