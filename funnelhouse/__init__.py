"""Customer-acquisition analytics on Spark: from raw sales events and leads to audited facts."""

__version__ = "0.1.0"
