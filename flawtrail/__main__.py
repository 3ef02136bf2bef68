"""Entry point for ``python -m flawtrail`` and ``spark-submit``."""

from flawtrail.cli import main

if __name__ == "__main__":
    main()
