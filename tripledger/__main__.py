"""CLI entry point for ``python -m tripledger`` and ``spark-submit``."""

from tripledger.cli import main

if __name__ == "__main__":
    main()
