"""churnwise: churn-prediction data work on Spark.

Delivered subscriber extracts go through bronze, silver, audit and gold
tables, are profiled and monitored, and feed boosted-tree churn models that
are trained, evaluated, saved and applied with Spark ML.
"""

__version__ = "0.1.0"
