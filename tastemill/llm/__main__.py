"""Run a corpus query from the command line: ``python -m tastemill.llm JOB DATA_DIR [options]``."""

from tastemill.cli import main
from tastemill.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
