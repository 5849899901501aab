"""candyflow: batch and streaming analytics of match-three game crush events on Spark.

Every public function maps DataFrames to DataFrames (or starts a streaming query), so
Catalyst sees the whole plan: filters and column selections reach the Parquet scan, counts
aggregate map-side before any shuffle, and small dimensions are broadcast only after a
bounded size check.

Subpackages:

- ``sources``: table loaders with declared schemas, Parquet storage, synthetic generators.
- ``functions``: column expressions (labels, ranks, time-of-day, JSON encode and decode).
- ``operators``: filters, lookups, grouped counts, reports, data-quality and sketch queries.
- ``streaming``: stream sources, stateless and stateful stream operators, sinks.
- ``plans``: runnable jobs of ``(spark, folder)`` that read the tables of one folder.
"""

__version__ = "0.1.0"
