"""Entry point for ``python -m quotemill.llm`` and for spark-submit."""

from quotemill.llm.cli import main

if __name__ == "__main__":
    main()
