"""CLI entry point for ``python -m reelmart``; also serves as the application file for ``spark-submit``."""

from reelmart.cli import main

main()
