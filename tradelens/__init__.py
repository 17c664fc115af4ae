"""tradelens: Spark-native analytics for FX trading signals and terminal message logs.

The package turns a raw signal log into typed, enriched and labelled signals,
reports performance statistics by pattern, session, weekday and hour, merges
real trade outcomes, and decodes captured market-feed and order messages, in
batch or with Structured Streaming.  Everything is expressed with DataFrame
operations so that Catalyst plans it and executors run it in parallel.
"""

__version__ = "0.1.0"
