"""Relational building blocks: filters, the joined extracts, day grids, runs and
connected components."""
