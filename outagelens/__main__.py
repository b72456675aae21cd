"""Entry point for ``python -m outagelens`` and for ``spark-submit``."""

from outagelens.cli import main

if __name__ == "__main__":
    main()
