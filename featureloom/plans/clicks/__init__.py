"""Ingestion, profiling, encoding and modelling of the display-ad click log."""
