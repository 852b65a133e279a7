"""CLI entry point for ``python -m catchment`` and ``spark-submit``."""

from catchment.cli import main

main()
