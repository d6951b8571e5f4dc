"""CLI entry point for ``python -m wardwatch`` and ``spark-submit``."""

from wardwatch.cli import main

if __name__ == "__main__":
    main()
