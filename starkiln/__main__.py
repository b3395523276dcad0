"""Entry point for `python -m starkiln` and for `spark-submit`."""

import sys

from starkiln.cli import main

sys.exit(main())
