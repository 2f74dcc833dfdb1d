"""CLI entry point for ``python -m firmwatch`` and ``spark-submit``."""

from firmwatch.cli import main

main()
