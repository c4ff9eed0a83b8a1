"""CLI entry point for ``python -m tilth`` and ``spark-submit``."""

from tilth.cli import main

if __name__ == "__main__":
    main()
