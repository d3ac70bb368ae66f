"""Payment-transaction feature engineering and analysis on Spark."""

__version__ = "0.1.0"
