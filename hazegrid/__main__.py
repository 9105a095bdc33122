"""Entry point for ``python -m hazegrid`` and ``spark-submit``."""

from hazegrid.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
