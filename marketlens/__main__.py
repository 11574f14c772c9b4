"""Entry point for ``python -m marketlens`` and ``spark-submit``."""

import sys

from marketlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
