"""CLI entry point: ``python -m costlake`` or ``spark-submit costlake/__main__.py``."""

from costlake.cli import main

if __name__ == "__main__":
    main()
