"""Payment verification and fraud analytics over a friendship graph, on Apache Spark."""

__version__ = "0.1.0"
