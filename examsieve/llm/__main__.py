"""Run a corpus query from the command line: ``python -m examsieve.llm --help``."""

from examsieve.cli import main
from examsieve.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
