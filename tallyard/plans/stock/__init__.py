"""Jobs that report on stock on hand."""
