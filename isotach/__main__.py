"""Command-line entry point: ``python -m isotach --help``."""

from isotach.cli import main

if __name__ == "__main__":
    main()
