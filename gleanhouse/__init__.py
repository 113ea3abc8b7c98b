"""Spark jobs that turn captured web pages, CSV deliveries and sensor feeds into clean tables."""

__version__ = "0.1.0"
