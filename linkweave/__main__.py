"""Entry point for ``python -m linkweave`` and ``spark-submit``."""

from linkweave.cli import main

main()
