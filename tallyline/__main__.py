"""CLI entry point: ``python -m tallyline`` or ``spark-submit tallyline/__main__.py``."""

from tallyline.cli import main

main()
