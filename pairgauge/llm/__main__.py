"""CLI entry point for the corpus jobs: ``python -m pairgauge.llm JOB --data FOLDER``."""

import sys

from pairgauge.cli import main
from pairgauge.llm.queries import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
