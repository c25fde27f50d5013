"""Entry point for the corpus jobs; see ``python -m halfstar.llm --help``."""

from halfstar.cli import main
from halfstar.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
