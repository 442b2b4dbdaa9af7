"""Link-graph analytics for wiki dumps on Apache Spark."""

__version__ = "0.1.0"
