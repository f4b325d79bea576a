"""Entry point for ``python -m flightmart`` and for ``spark-submit``."""

import sys

from flightmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
