"""Forecasting, model training and optimisation jobs."""
