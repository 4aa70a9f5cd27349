"""CLI entry point for ``python -m patronage`` and ``spark-submit``."""

import sys

from patronage.cli import main

sys.exit(main())
