"""Entry point for ``python -m soundshelf`` and for ``spark-submit``."""

from soundshelf.cli import main

if __name__ == "__main__":
    main()
