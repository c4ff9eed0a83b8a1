"""Tilth: ingestion, analysis and modelling of farm, soil, climate and sensor data on Spark."""

__version__ = "0.1.0"
