"""Entry point for ``python -m yieldloom`` and ``spark-submit``."""

from yieldloom.cli import main

if __name__ == "__main__":
    main()
