"""streamtables: changelog analytics, event-time windows and ordered keyed state on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions (``operators``), typed
readers and writers (``sources``, ``sinks``), column expressions (``functions``),
Structured Streaming jobs (``streaming``) and ready-made jobs over a shop's change
feeds (``plans``).  Everything is expressed with the DataFrame API so Catalyst can
prune columns, push filters into the Parquet scan and plan the shuffles.
"""

__version__ = "0.1.0"
