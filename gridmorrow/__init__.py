"""Day-ahead electricity load forecasting for many grid areas, on Spark."""

__version__ = "0.2.0"
