"""Ingest market data provider responses into a typed, deduplicated price bar store using Spark."""

__version__ = "0.1.0"
