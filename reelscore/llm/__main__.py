"""Run any corpus job from the command line: `python -m reelscore.llm JOB DATA_DIR [options]`."""

from reelscore.cli import main
from reelscore.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
