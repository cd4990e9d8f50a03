"""Entry point for ``python -m tillcast``."""

import sys

from tillcast.cli import main

sys.exit(main())
