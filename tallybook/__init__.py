"""Retail point-of-sale analytics on Spark.

Turns sale submissions and logged web requests into a validated,
de-duplicated sales ledger, and computes revenue KPIs, period
comparisons, rankings, brand scores, anomalies, inventory cover, cohorts,
alerts and a seasonal forecast from that ledger.  Every operator is a
function from DataFrames to a DataFrame built on Spark SQL, MLlib or
Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
