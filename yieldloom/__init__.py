"""Capture, normalise and analyse stablecoin lending rates with Apache Spark."""

__version__ = "0.1.0"
