"""Location-based market analysis over a national business directory, on Apache Spark."""

__version__ = "0.1.0"
