"""Entry point for ``python -m tianguis`` and ``spark-submit``."""

from tianguis.cli import main

if __name__ == "__main__":
    main()
