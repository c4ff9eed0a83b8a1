"""Helpers for the operators: column expressions, SQL constants and vectorised batch routines."""
