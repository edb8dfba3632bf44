"""CLI entry point for `python -m fluewatch` and `spark-submit`."""

from fluewatch.cli import main

if __name__ == "__main__":
    main()
