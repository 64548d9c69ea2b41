"""Run a corpus job from the command line: ``python -m staycast.llm JOB DATA_DIR ...``."""

from staycast.cli import discover_jobs, main
from staycast.llm import jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs))
