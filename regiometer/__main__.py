"""Entry point for `python -m regiometer` and for `spark-submit`."""

import sys

from regiometer.cli import main

if __name__ == "__main__":
    sys.exit(main())
