"""Stock-quote ingestion, technical indicators and price alerts on Apache Spark."""

__version__ = "0.1.0"
