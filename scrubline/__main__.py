"""Entry point for ``python -m scrubline`` and ``spark-submit``."""

import sys

from scrubline.cli import main

if __name__ == "__main__":
    sys.exit(main())
