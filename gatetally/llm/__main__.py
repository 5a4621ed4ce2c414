"""Corpus CLI entry point for ``python -m gatetally.llm`` and ``spark-submit``."""

from gatetally.llm.cli import main

if __name__ == "__main__":
    main()
