"""Order analytics and long-delivery prediction on Apache Spark."""

__version__ = "0.1.0"
