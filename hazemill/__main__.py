"""CLI entry point. Run `python -m hazemill` or pass this file to spark-submit."""

import sys

from hazemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
