"""Entry point for ``python -m marketlake`` and ``spark-submit``."""

import sys

from marketlake.cli import main

sys.exit(main())
