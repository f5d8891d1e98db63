"""Estimators and models that are fitted on training data and applied to new data."""
