"""Entry point for ``python -m assayloom`` and ``spark-submit``."""

import sys

from assayloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
