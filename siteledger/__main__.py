"""CLI entry point for ``python -m siteledger`` and ``spark-submit``."""

from siteledger.cli import main

if __name__ == "__main__":
    main()
