"""Wi-Fi handover quality by adapter and driver version, computed with Spark."""

__version__ = "0.1.0"
