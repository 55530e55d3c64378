"""CLI entry point for ``python -m tallyard`` and ``spark-submit``."""

from tallyard.cli import main

if __name__ == "__main__":
    main()
