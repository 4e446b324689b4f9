"""Run with ``python -m rollbook`` or pass this file to ``spark-submit``."""

import sys

from rollbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
