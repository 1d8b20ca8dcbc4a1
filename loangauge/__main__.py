"""Entry point for ``python -m loangauge`` and ``spark-submit``."""

import sys

from loangauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
