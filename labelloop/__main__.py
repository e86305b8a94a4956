"""Entry point for ``python -m labelloop`` and ``spark-submit``."""

from labelloop.cli import main

if __name__ == "__main__":
    main()
