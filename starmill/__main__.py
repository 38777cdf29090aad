"""CLI entry point for ``python -m starmill`` and ``spark-submit``."""

import sys

from starmill.cli import main

sys.exit(main())
