"""Maintenance jobs that load, validate, merge and store the tables."""
