"""CLI entry point for ``python -m episurv`` and ``spark-submit``."""

from episurv.cli import main

if __name__ == "__main__":
    main()
