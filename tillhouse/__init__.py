"""A retail sales warehouse on PySpark: from raw order feeds to a star schema and its reports."""

__version__ = "0.1.0"
