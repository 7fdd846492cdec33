"""Entry point for ``python -m vouchgraph`` and ``spark-submit``."""

from vouchgraph.cli import main

if __name__ == "__main__":
    main()
