"""Forecasting and estimation models trained on historical loan book data."""
