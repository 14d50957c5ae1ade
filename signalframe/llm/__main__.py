"""Command-line interface for the corpus jobs: ``python -m signalframe.llm JOB DATA_DIR [options]``."""

from signalframe.cli import main
from signalframe.llm import jobs
from signalframe.plans.catalog import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
