"""Run a corpus job from the command line: ``python -m pedalcast.llm JOB DATA_DIR [options]``."""

from pedalcast.cli import discover_jobs, main
from pedalcast.llm import queries

if __name__ == "__main__":
    main(offered=discover_jobs([queries]))
