"""Entry point for ``python -m driftload`` and for ``spark-submit``."""

import sys

from driftload.cli import main

if __name__ == "__main__":
    sys.exit(main())
