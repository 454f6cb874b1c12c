"""Entry point for `python -m quotewright` and for spark-submit."""

from quotewright.cli import main

if __name__ == "__main__":
    main()
