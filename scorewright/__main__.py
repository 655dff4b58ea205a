"""CLI entry point for ``python -m scorewright`` and ``spark-submit``."""

import sys

from scorewright.cli import main

sys.exit(main())
