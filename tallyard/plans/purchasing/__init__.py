"""Jobs that create, update and report on purchase orders."""
