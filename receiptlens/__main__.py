"""CLI entry point for ``python -m receiptlens`` and ``spark-submit``."""

from receiptlens.cli import main

if __name__ == "__main__":
    main()
