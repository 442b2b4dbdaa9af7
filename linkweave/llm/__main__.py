"""Run a corpus job from the command line: ``python -m linkweave.llm --help``."""

from linkweave.cli import main
from linkweave.llm.jobs import JOBS

main(jobs=JOBS)
