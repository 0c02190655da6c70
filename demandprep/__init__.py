"""Prepare daily retail demand data for forecasting with Spark."""

__version__ = "0.1.0"
