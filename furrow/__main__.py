"""Entry point for ``python -m furrow`` and ``spark-submit``."""

import sys

from furrow.cli import main

if __name__ == "__main__":
    sys.exit(main())
