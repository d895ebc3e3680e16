"""Scoring and forecasting models, trained on data before a time split and applied after it."""
