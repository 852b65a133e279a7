"""A retail data warehouse and store-location analytics built on PySpark."""

__version__ = "0.1.0"
