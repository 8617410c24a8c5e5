"""epiflow: weather-driven dengue surveillance analytics on Spark.

The package turns landed text files (case notifications, station weather,
curated weekly features and labels) into a weekly city panel, trains and
evaluates a boosted-tree case model, scores incoming weather forecasts with
Structured Streaming into an upserted predictions store, and serves the
history and predictions as query-ready tables.

Every operator is a DataFrame-to-DataFrame function built from Spark SQL
expressions, so Catalyst can prune, push down and fuse it; I/O lives at the
edges in ``epiflow.sources``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
