"""CLI entry point for `python -m skytally` and `spark-submit`."""

import sys

from skytally.cli import main

sys.exit(main())
