"""CLI entry point for ``python -m macrotide`` and ``spark-submit``."""

import sys

from macrotide.cli import main

if __name__ == "__main__":
    sys.exit(main())
