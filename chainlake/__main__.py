"""CLI entry point for ``python -m chainlake`` and ``spark-submit``."""

from chainlake.cli import main

main()
