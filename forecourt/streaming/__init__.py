"""Structured Streaming forms of the load, the daily averages and the stations.

Each ``start_*`` function takes a streaming DataFrame and output locations and
returns the started queries.  Outputs are exactly-once: the row sink is Spark's
file sink (which commits through its own log), and aggregated tables are
changelogs written per micro-batch into a partition named by the batch id, so a
batch replayed after a failure overwrites its own partition instead of adding
to it.  Readers take the latest change per key.
"""
