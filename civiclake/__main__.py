"""CLI entry point for ``python -m civiclake``."""

import sys

from civiclake.cli import main

sys.exit(main())
