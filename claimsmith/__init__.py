"""claimsmith: a medallion-style motor-insurance analytics pipeline on Apache Spark.

Raw feeds (claims, policies, customers, first notices of loss, payments,
vehicles) are cleaned into one-row-per-key tables, joined into a claims fact,
summarised into KPI views, versioned into type-2 histories and masked for
general readers.  Every step is a DataFrame transformation, so the same code
runs in batch and inside Structured Streaming micro-batches.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
