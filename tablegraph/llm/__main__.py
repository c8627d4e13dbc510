"""Entry point for ``python -m tablegraph.llm`` and for ``spark-submit``."""

import sys

from tablegraph.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
