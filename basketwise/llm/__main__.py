"""Command-line entry point for the text jobs: ``python -m basketwise.llm JOB``."""

from basketwise.cli import discover_jobs, main
from basketwise.llm import jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs))
