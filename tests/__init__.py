"""Test suite for tallyard."""
