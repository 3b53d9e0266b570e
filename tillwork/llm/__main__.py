"""Command-line entry point: `python -m tillwork.llm <job> <folder> [options]`."""

import sys

from tillwork.cli import main
from tillwork.jobs import get_module_jobs
from tillwork.llm import queries

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(queries)))
