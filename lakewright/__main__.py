"""Run a job with ``python -m lakewright``, or pass this file to ``spark-submit``."""

import sys

from lakewright.cli import main

if __name__ == "__main__":
    sys.exit(main())
