"""flockstat: batch and streaming analytics on social-post exports with PySpark.

The library turns raw export lines (tweet CSV, profile CSV and a post-history
XML dump) into typed DataFrames and answers questions about them: word counts,
per-user activity, regional cohorts, top favourited tweets, location rankings,
mention graphs and data-quality reports.  Every query is a plain
``DataFrame -> DataFrame`` composition of built-in Spark functions, so Catalyst
plans it and the work is partitioned and shuffled by Spark.

Layout:

* ``flockstat.functions`` -- column expressions (field splitting, escapes,
  entity decoding, word counting, timestamps).
* ``flockstat.sources``   -- readers, ingest of the three exports and sinks.
* ``flockstat.operators`` -- reusable relational operators (joins, aggregates,
  top-k, graph algorithms).
* ``flockstat.plans``     -- the end-to-end queries.
* ``flockstat.streaming`` -- incremental and streaming versions of the jobs.
"""

__version__ = "0.1.0"
