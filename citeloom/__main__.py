"""Entry point for ``python -m citeloom`` and for ``spark-submit``."""

import sys

from citeloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
