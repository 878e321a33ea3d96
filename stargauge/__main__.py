"""CLI entry point, also usable as the application file for ``spark-submit``."""

from stargauge.cli import main

if __name__ == "__main__":
    main()
