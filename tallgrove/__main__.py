"""Entry point for ``python -m tallgrove`` and ``spark-submit``."""

from tallgrove.cli import main

if __name__ == "__main__":
    main()
