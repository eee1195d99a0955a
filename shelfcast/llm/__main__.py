"""Command-line entry point for the corpus reports: ``python -m shelfcast.llm --help``."""

import sys

from shelfcast.cli import main
from shelfcast.llm import queries
from shelfcast.plans.catalog import discover_jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(queries)))
