"""Readers for the raw telemetry tables and the files Spark writes."""
