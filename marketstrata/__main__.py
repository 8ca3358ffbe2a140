"""CLI entry point for ``python -m marketstrata`` and ``spark-submit marketstrata/__main__.py``."""

import sys

from marketstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
