"""CLI entry point for ``python -m deedflow`` and ``spark-submit``."""

from deedflow.cli import main

main()
