"""CLI entry point for `python -m panelcast` and `spark-submit`."""

import sys

from panelcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
