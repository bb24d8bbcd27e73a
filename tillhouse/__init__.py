"""A retail analytics warehouse on Apache Spark."""

__version__ = "0.1.0"
