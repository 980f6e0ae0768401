"""Next-day electricity load forecasting for multiple load areas, built on Apache Spark."""

__version__ = "0.1.0"
