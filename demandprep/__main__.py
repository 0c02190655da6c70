"""CLI entry point for ``python -m demandprep`` and ``spark-submit``."""

import sys

from demandprep.cli import main

if __name__ == "__main__":
    sys.exit(main())
