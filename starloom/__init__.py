"""Starloom builds, validates and reports on dimensional warehouses with Spark."""

__version__ = "0.1.0"
