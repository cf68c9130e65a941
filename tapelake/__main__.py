"""CLI entry point for ``python -m tapelake``."""

from tapelake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
