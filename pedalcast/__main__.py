"""Entry point for ``python -m pedalcast`` and spark-submit."""

from pedalcast.cli import main

if __name__ == "__main__":
    main()
