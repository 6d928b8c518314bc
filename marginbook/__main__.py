"""CLI entry point for ``python -m marginbook`` and ``spark-submit``."""

import sys

from marginbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
