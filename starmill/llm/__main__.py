"""Corpus CLI entry point for ``python -m starmill.llm`` and ``spark-submit``."""

import sys

from starmill.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
