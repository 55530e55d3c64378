"""Tests with hand-computed results that cover the boundary conditions of each job."""
