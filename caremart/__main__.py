"""CLI entry point for `python -m caremart` and `spark-submit caremart/__main__.py`."""

from caremart.cli import main

if __name__ == "__main__":
    main()
