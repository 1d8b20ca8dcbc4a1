"""Analyses that take DataFrames and return a DataFrame."""
