"""Shared lookup tables of area names and codes, and the jobs that maintain them."""
