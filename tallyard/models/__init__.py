"""Forecasting, machine learning models and order planning as DataFrame transformations."""
