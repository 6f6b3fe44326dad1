"""Readers and writers for the data sources and sinks used by the jobs."""
