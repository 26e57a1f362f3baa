"""Entry point for `python -m getsuji` and `spark-submit`."""

from getsuji.cli import main

if __name__ == "__main__":
    main()
