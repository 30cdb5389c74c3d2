"""CLI entry point for ``python -m tickermood.llm`` and ``spark-submit``."""

from tickermood.llm.cli import main

if __name__ == "__main__":
    main()
