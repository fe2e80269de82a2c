"""Entry point for ``python -m basketwise JOB --data DIR``. Also works with spark-submit."""

from basketwise.cli import main

if __name__ == "__main__":
    main()
