"""CLI entry point for `python -m tagloom` and `spark-submit`."""

import sys

from tagloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
