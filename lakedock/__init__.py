"""lakedock: turn files dropped by partners into analytics-ready tables with Spark.

The library covers four pieces of data work, each written as ordinary DataFrame
operations so that Catalyst plans them and executors run them in parallel:

* ingest: list remote folders, keep data files, land them byte for byte;
* route: turn object-written notifications into actions chosen by path;
* encode: replace low-cardinality string columns with dense integer codes;
* load: publish files as catalog tables, replacing rows and schema atomically.

``lakedock.operators`` holds ``DataFrame -> DataFrame`` building blocks,
``lakedock.functions`` column expressions, ``lakedock.sources`` readers and
writers, ``lakedock.plans`` the jobs over the landing-flow tables, and
``lakedock.streaming`` the incremental forms of those jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
