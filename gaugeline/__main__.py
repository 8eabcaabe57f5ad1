"""CLI entry point for ``python -m gaugeline``."""

import sys

from gaugeline.cli import main

sys.exit(main())
