"""Liveability: neighbourhood scores and their aggregation to larger areas."""
