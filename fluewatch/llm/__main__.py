"""CLI entry point for the corpus queries: `python -m fluewatch.llm --help`."""

from fluewatch.cli import main, discover_queries
from fluewatch.llm import queries

if __name__ == "__main__":
    main(offered=discover_queries(queries))
