"""Entry point for ``python -m gatetally``."""

from gatetally.cli import main

if __name__ == "__main__":
    main()
