"""``python -m tianguis.llm JOB DATA`` runs one corpus job."""

from tianguis.cli import jobs_of, main
from tianguis.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_of(jobs))
