"""Inventory business logic, implemented as DataFrame transformations."""
