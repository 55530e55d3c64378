"""Jobs that post stock movements."""
