"""Entry point for ``python -m orderlens`` and for ``spark-submit``."""

from orderlens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
