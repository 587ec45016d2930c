"""CLI entry point. Run ``python -m logwake``, or pass this file to ``spark-submit``."""

from logwake.cli import main

if __name__ == "__main__":
    main()
