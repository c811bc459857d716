"""Synthetic test data at any scale: schema-based rows, related tables and time grids."""
