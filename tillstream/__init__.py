"""Batch and streaming purchase-event analytics on Apache Spark."""

__version__ = "0.1.0"
