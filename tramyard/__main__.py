"""CLI entry point for `python -m tramyard` and `spark-submit`."""

from tramyard.cli import main

if __name__ == "__main__":
    main()
