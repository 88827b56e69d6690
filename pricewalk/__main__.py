"""Entry point of ``python -m pricewalk``."""

from pricewalk.cli import main

if __name__ == "__main__":
    main()
