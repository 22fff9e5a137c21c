"""Entry point for ``python -m ticklab`` and ``spark-submit``."""

from ticklab.cli import main

if __name__ == "__main__":
    main()
