"""Entry point for ``python -m callsheet`` and ``spark-submit``."""

import sys

from callsheet.cli import main

if __name__ == "__main__":
    sys.exit(main())
