"""CLI entry point for `python -m rinkside` and `spark-submit`."""

from rinkside.cli import main

if __name__ == "__main__":
    main()
