"""CLI entry point for `python -m hearthwatt` and spark-submit."""

from hearthwatt.cli import main

if __name__ == "__main__":
    main()
