"""payrail: payment-stream routing and analytics on Apache Spark.

Card and wallet payments arrive as JSON records on two feeds.  payrail validates
and decodes them, normalizes both into one transaction schema, routes declined
payments to a dead-letter output and accepted ones to per-method outputs, and
maintains per-method totals and per-minute counts with an arrival-order lateness
rule.  Every job is a DataFrame plan, so the same transforms run as batch jobs
over stored feeds and as Structured Streaming jobs over live ones.
"""

__version__ = "0.1.0"
