"""Entry point for ``python -m bilanlake`` and ``spark-submit``."""

import sys

from bilanlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
