"""Makes the package runnable with ``python -m`` and with spark-submit."""

from airgauge.cli import main

if __name__ == "__main__":
    main()
