"""Daily retail fuel-price analytics on Spark.

The library turns fetched retailer feed documents into an append-only raw table,
types and audits the raw rows, and derives a station dimension, a price history
with validity intervals, current prices and daily brand averages, with incremental
and streaming refreshes and data-quality checks.

Layout:

* ``functions``  - Column expressions (price and date parsing, rounding, JSON lookups).
* ``operators``  - generic DataFrame operators (latest row per key, change flags,
  period numbering, upserts, quality checks, multiset differences).
* ``sources``    - readers and writers (feed archive, raw table, JDBC, table helpers).
* ``plans``      - the fuel-price models built from the operators.
* ``streaming``  - Structured Streaming forms of the load, the averages and the stations.
* ``jobs``       - one function per named job, taking ``(spark, folder)``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
