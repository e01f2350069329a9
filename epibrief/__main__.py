"""Entry point for `python -m epibrief` and for spark-submit."""

from epibrief.cli import main

if __name__ == "__main__":
    main()
