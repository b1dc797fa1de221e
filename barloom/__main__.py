"""CLI entry point. Run with ``python -m barloom`` or pass this file to ``spark-submit``."""

import sys

from barloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
