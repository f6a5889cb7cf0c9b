"""CLI entry point for ``python -m signtally`` or ``spark-submit``."""

from signtally.cli import main

main()
