"""Data sources and sinks: topics, tables, delimited files and reports."""
