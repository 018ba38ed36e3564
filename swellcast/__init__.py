"""Volatility analytics and forecasting for daily price bars, on Apache Spark."""

__version__ = "0.1.0"
