"""Command-line entry point for the corpus queries."""

import sys

from tillsight.catalog import discover_queries
from tillsight.cli import main
from tillsight.llm import queries

if __name__ == "__main__":
    sys.exit(main(queries=discover_queries(queries)))
