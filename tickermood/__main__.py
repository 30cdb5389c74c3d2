"""CLI entry point for ``python -m tickermood`` and ``spark-submit``."""

from tickermood.cli import main

if __name__ == "__main__":
    main()
