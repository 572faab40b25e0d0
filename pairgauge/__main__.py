"""CLI entry point for ``python -m pairgauge`` and ``spark-submit``."""

import sys

from pairgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
