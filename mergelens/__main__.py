"""Entry point for ``python -m mergelens`` and ``spark-submit``."""

from mergelens.cli import main

if __name__ == "__main__":
    main()
