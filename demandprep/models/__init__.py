"""Demand models fitted on the prepared data, and the backtests that score them."""
