"""CLI entry point for ``python -m swellcast`` and ``spark-submit``."""

from swellcast.cli import main

if __name__ == "__main__":
    main()
