"""Data sources and sinks: stored tables, message logs and output directories."""
