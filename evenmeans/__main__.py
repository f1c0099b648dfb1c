"""CLI entry point for `python -m evenmeans` and `spark-submit`."""

from evenmeans.cli import main

if __name__ == "__main__":
    main()
