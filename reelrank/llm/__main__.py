"""``python -m reelrank.llm JOB DATA_DIR [options]`` runs one of the corpus jobs."""

from reelrank.cli import main
from reelrank.jobs import discover_jobs
from reelrank.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
