"""Entry point for ``python -m wakeline`` and ``spark-submit wakeline/__main__.py``."""

import sys

from wakeline.cli import main

sys.exit(main())
