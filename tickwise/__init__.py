"""tickwise: end-of-day stock price analytics on Spark.

The library reads vendor price lines, cleans and types them, carries the
last known close over gaps, and derives returns, traded value, volatility
and rankings.  Results are published as partitioned Parquet tables that are
registered in the Spark catalog and can be queried with Spark SQL.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own expressions, windows, aggregates and joins, so Catalyst plans
the work and it runs on any cluster size.
"""

__version__ = "0.1.0"
