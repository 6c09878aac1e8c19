"""Renewal-churn analytics on Spark.

From monthly policy snapshots the library derives renewal dates and churn labels,
attaches point-in-time features, makes repeatable training splits, profiles and
cleans the data, trains one boosted-tree model per product family, and scores
upcoming renewals in batch or as a stream.  Every step is a DataFrame job.
"""

__version__ = "0.1.0"
