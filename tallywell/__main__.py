"""Entry point for ``python -m tallywell`` and ``spark-submit``."""

from tallywell.cli import main

if __name__ == "__main__":
    main()
