"""Jobs that analyse resource consumption and its cost."""
