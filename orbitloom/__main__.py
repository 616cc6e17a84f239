"""Entry point for `python -m orbitloom` and for `spark-submit`."""

from orbitloom.cli import main

if __name__ == "__main__":
    main()
