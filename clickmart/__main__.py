"""CLI entry point for `python -m clickmart` and `spark-submit clickmart/__main__.py`."""

import sys

from clickmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
