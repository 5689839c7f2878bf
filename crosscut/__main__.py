"""Entry point for ``python -m crosscut``."""

from crosscut.cli import main

if __name__ == "__main__":
    main()
