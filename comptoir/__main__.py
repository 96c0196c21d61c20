"""Entry point for ``python -m comptoir`` and ``spark-submit``."""

from comptoir.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
