"""Storage layer for tables and intermediate results."""
