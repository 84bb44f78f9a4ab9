"""Exact and approximate distributions and trends across tickets."""
