"""Pull-request analytics on Spark: from API pages to a star schema, reports and live metrics."""

__version__ = "0.1.0"
