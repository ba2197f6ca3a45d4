"""Entry point for `python -m seatlens` and spark-submit."""

from seatlens.cli import main

if __name__ == "__main__":
    main()
