"""Run a corpus job by name: ``python -m emberwick.llm JOB INPUT OUT_DIR``."""

from emberwick.cli import discover_jobs, main
from emberwick.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
