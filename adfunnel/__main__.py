"""Entry point for `python -m adfunnel` and `spark-submit`."""

import sys

from adfunnel.cli import main

if __name__ == "__main__":
    sys.exit(main())
