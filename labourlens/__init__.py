"""labourlens: regional labour-market statistics on Apache Spark.

The library turns four collected public feeds (benefit claimants, job offers,
national jobseekers and census population) into typed staging tables,
dimensions and marts, with data-quality checks at each layer.  Every public
function takes and returns Spark DataFrames, so the work runs on the cluster
and composes with the rest of a Spark job.

Layout
------
``functions``  column expressions: JSON field typing, rounding, period labels
``sources``    raw tables, landing files, recorded API pages, notifications
``operators``  generic relational operators and data-quality checks
``plans``      the feed models: staging, marts, analytics, builds
``sinks``      versioned snapshots, clustered marts, NDJSON/JSON-array files
``streaming``  Structured Streaming ingestion and refresh jobs
"""

__version__ = "0.1.0"
