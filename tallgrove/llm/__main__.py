"""Entry point for ``python -m tallgrove.llm JOB DATA_DIR``."""

from tallgrove.cli import main
from tallgrove.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
