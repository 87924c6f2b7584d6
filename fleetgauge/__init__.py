"""Spark jobs that publish, capture, clean and analyze telemetry from a fleet of climate sensors."""

__version__ = "0.1.0"
