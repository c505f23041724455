"""Entry point for ``python -m tablecraft``."""

import sys

from tablecraft.cli import main

if __name__ == "__main__":
    sys.exit(main())
