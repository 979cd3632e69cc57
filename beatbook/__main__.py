"""Entry point for `python -m beatbook` and `spark-submit`."""

import sys

from beatbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
