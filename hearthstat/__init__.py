"""hearthstat: housing-market and economic time-series analytics on Spark.

The package turns landed tables (parcel assessments, ticker closes, rate
observation payloads, statistics-document page text, RSS fetches, housing
starts) into typed, keyed panels; builds lag and rolling features; computes
correlations and regime statistics; fits and validates per-market boosted-tree
forecasters; and renders reports -- for many markets at once.

Layout:
  sources/    readers and parsers of landed data (JSON, XML, page text, indexes)
  functions/  column expressions (cleaning, dates, statistics helpers)
  operators/  keyed time-series operators, fold assignment, the tree booster
  plans/      the named jobs, each a function of (spark, data_dir, ...)
  streaming/  incremental forms of the ingestion and scoring jobs
"""

__version__ = "0.1.0"
