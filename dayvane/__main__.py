"""Entry point for ``python -m dayvane`` and ``spark-submit``."""

import sys

from dayvane.cli import main

if __name__ == "__main__":
    sys.exit(main())
