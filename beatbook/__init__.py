"""Field-sales reports and analytics on PySpark.

Sales reps visit customers and record one entry per product sold. This package ingests those entries, applies
incremental updates, and builds rankings, ledgers, summaries, audits and forecasts from them.
"""

__version__ = "0.1.0"
