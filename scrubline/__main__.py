"""Entry point for ``python -m scrubline`` and ``spark-submit``."""

from scrubline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
