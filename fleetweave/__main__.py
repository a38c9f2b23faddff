"""Entry point for ``python -m fleetweave`` and ``spark-submit``."""

from fleetweave.cli import main

if __name__ == "__main__":
    main()
