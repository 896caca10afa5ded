"""Entry point for ``python -m growthsieve`` and ``spark-submit``."""

import sys

from growthsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
