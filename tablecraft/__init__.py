"""tablecraft: analytics-ready data models built as Spark DataFrame jobs.

The package turns raw entity and event tables into warehouse models:
cumulative snapshots with nested history, type 2 slowly changing dimensions,
deduplicated fact tables, activity date lists and bitmasks, monthly metric
arrays and a property graph.

Layout
------
functions   column expressions (tiers, flags, clock parsing, bitmasks, JSON)
operators   schema-generic ``DataFrame -> DataFrame`` transformations
sources     declared schemas, readers, partitioned sinks and upserts
plans       the jobs that bind operators to concrete tables
streaming   Structured Streaming versions of the hit ingest and counters
"""

__version__ = "0.1.0"
