"""Entry point for ``python -m tablegraph`` and for ``spark-submit``."""

import sys

from tablegraph.cli import main

if __name__ == "__main__":
    sys.exit(main())
