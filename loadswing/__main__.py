"""CLI entry point for `python -m loadswing` and spark-submit."""

from loadswing.cli import main

if __name__ == "__main__":
    main()
