"""Forecasters trained and scored as distributed Spark jobs."""
