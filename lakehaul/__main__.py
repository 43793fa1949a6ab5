"""CLI entry point for ``python -m lakehaul`` and ``spark-submit``."""

import sys

from lakehaul.cli import main

sys.exit(main())
