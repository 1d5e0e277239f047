"""delaylake: rail-delay data lake jobs on Apache Spark.

Two flows share one set of DataFrame operators:

* the station flow turns raw station-delay topic messages into bronze,
  silver and gold Parquet layers, checks their quality and trains a
  one-feature delay model on gold;
* the feed flow decodes GTFS-Realtime snapshots into trip-update and
  service-alert events, aggregates them into route-hour features, loads
  them into a warehouse and trains a formula model on warehouse history.

Operators are ``DataFrame -> DataFrame`` functions; sources and sinks keep
I/O at the edges; ``plans`` composes them into the jobs a data team runs;
``streaming`` holds the Structured Streaming forms of the same jobs.
"""

__version__ = "0.1.0"
