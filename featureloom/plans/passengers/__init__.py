"""Ingestion, profiling, feature engineering and classification jobs for passenger data."""
