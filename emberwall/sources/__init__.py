"""Readers for raw log and lookup tables, and writers for event and rollup tables."""
