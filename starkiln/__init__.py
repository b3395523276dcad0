"""A star-schema warehouse of local businesses and their reviews, built and queried with PySpark."""

__version__ = "0.1.0"
