"""CLI entry point for ``python -m wattlake`` and ``spark-submit``."""

import sys

from wattlake.cli import main

sys.exit(main())
