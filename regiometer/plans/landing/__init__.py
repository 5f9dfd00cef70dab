"""Domain-agnostic ingestion of landed files into tables."""
