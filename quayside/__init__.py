"""Quayside: load landed API responses and topic messages into keyed staging tables on Spark."""

__version__ = "0.1.0"
