"""CLI entry point for the corpus jobs: ``python -m soundshelf.llm <job> <input folder>``."""

from soundshelf.cli import main
from soundshelf.jobs import discover_jobs
from soundshelf.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
