"""CLI entry point for ``python -m tripmesh`` and ``spark-submit``."""

import sys

from tripmesh.cli import run

if __name__ == "__main__":
    sys.exit(run(sys.argv[1:]))
