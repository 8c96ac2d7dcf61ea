"""Entry point for ``python -m fleetframe`` and for ``spark-submit``."""

import sys

from fleetframe.cli import main

sys.exit(main())
