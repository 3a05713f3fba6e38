"""Entry point for ``python -m docketflow`` and ``spark-submit``."""

from docketflow.cli import main

if __name__ == "__main__":
    main()
