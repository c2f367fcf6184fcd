"""Millrace: change-data-capture pipelines on PySpark, from source database to serving tables."""

__version__ = "0.1.0"
