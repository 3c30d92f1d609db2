"""Forecasting, scoring and clustering models trained on stored order lines."""
