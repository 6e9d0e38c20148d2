"""Spark jobs that monitor open sales orders and their promised delivery dates."""

from orderwatch.rules import Rules

__all__ = ["Rules"]
