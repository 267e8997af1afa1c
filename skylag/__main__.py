"""CLI entry point for ``python -m skylag`` and ``spark-submit``."""

from skylag.cli import main

if __name__ == "__main__":
    main()
