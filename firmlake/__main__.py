"""CLI entry point for ``python -m firmlake``."""

from firmlake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
