"""spreadwatch: cross-exchange market data on Spark.

Raw ticker and candle feeds are normalized into one deduplicated, exact-decimal
price table; cross-exchange gaps are found with a time-band join; reports,
audits and monitoring queries read the three table layers. The same
DataFrame operators run in batch and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
