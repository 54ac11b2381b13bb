"""CLI entry point for ``python -m faretrail``."""

from faretrail.cli import main

if __name__ == "__main__":
    main()
