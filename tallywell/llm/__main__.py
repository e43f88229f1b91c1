"""Entry point for ``python -m tallywell.llm``, which exposes each corpus job as a command."""

from tallywell.cli import main
from tallywell.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
