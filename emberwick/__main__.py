"""Entry point for ``python -m emberwick`` and ``spark-submit``."""

from emberwick.cli import main

if __name__ == "__main__":
    main()
