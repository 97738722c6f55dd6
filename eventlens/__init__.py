"""eventlens: product and service event analytics on Spark.

Broker messages carrying JSON events (page views, purchases, system errors) are
decoded and validated, rolled into event-time window metrics, stored as an
upsertable revision log, and queried as time series, top-N rankings, live KPI
snapshots, sessions, funnels and operational reports. Every operator is a plain
``DataFrame -> DataFrame`` function, so the same code serves batch tables and
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
