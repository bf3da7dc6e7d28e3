"""Entry point for ``python -m eralens`` and for ``spark-submit``."""

from eralens.cli import main

if __name__ == "__main__":
    main()
