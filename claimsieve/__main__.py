"""Entry point for ``python -m claimsieve``."""

import sys

from claimsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
