"""E-commerce and clickstream analytics on PySpark."""

__version__ = "0.1.0"
