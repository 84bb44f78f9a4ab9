"""CLI entry point for `python -m deskmeter` and spark-submit."""

from deskmeter.cli import main

if __name__ == "__main__":
    main()
