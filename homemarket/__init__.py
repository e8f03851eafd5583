"""Housing-market analytics on Apache Spark, from monthly listing-service exports to dashboard tables."""

__version__ = "0.1.0"
