"""Spark-native analytics for streams of biodiversity occurrence records.

Provider records arrive as JSON from paged web APIs and message topics. This
package normalises them with native Spark expressions, lands them in a Parquet
occurrence table, and reports record, kingdom and distinct-species counts per
time window and provider, in batch and as Structured Streaming jobs.

Subpackages:

- ``functions``: column expressions (cleaning, JSON field lookup, labels).
- ``operators``: DataFrame -> DataFrame building blocks (extraction, windows,
  aggregations, pages, counters, report parsing, data-quality censuses).
- ``sources`` / ``sinks``: table, topic, paged-API and report-file I/O.
- ``streaming``: continuous ingest and continuously maintained window reports.
- ``plans``: the named jobs, each a function of ``(spark, root)`` where
  ``root`` is the folder holding the input tables.
"""

__version__ = "0.1.0"
