"""Wardline: load, audit and report on hospital capacity and quality data with Spark."""

__version__ = "0.1.0"
