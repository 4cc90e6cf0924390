"""Entry point for ``python -m mailsieve`` and ``spark-submit``."""

from mailsieve.cli import main

if __name__ == "__main__":
    main()
