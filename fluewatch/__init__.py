"""Emission reports and sensor analytics for industrial stacks, on Apache Spark."""

__version__ = "0.1.0"
