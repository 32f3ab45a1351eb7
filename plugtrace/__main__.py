"""CLI entry point: run ``python -m plugtrace``, or pass this file to ``spark-submit``."""

from plugtrace.cli import main

main()
