"""Entry point for ``python -m gridmorrow``. This file can also be passed to ``spark-submit``."""

from gridmorrow.cli import main

if __name__ == "__main__":
    main()
