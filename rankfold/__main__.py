"""Entry point for ``python -m rankfold`` and ``spark-submit``."""

from rankfold.cli import main

if __name__ == "__main__":
    main()
