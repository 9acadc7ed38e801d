"""Entry point for ``python -m rarelens`` and ``spark-submit``."""

from rarelens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
