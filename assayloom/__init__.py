"""Analytics and data-maintenance jobs for a clinical laboratory, built on PySpark."""

__version__ = "0.1.0"
