"""Regional housing, liveability and population indicators, computed and published with Spark."""

__version__ = "0.1.0"
