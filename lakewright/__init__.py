"""File-to-table jobs for Spark: land, validate, join, publish and report."""

__version__ = "0.1.0"
