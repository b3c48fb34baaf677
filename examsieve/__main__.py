"""Entry point for ``python -m examsieve`` and ``spark-submit``."""

from examsieve.cli import main

if __name__ == "__main__":
    main()
