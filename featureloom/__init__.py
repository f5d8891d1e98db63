"""Feature engineering, text preparation and classification on PySpark."""

__version__ = "0.1.0"
