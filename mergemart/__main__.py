"""CLI entry point for ``python -m mergemart`` and ``spark-submit mergemart/__main__.py``."""

from mergemart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
