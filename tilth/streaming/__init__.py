"""Restartable Structured Streaming jobs over the soil, farm, climate and sensor feeds."""
