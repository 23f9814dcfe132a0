"""Bronze, silver and gold analytics for market indices and marketplace orders, on Spark."""

__version__ = "0.1.0"
