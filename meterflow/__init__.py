"""Load, audit and analyse water-meter readings with PySpark."""

__version__ = "0.1.0"
