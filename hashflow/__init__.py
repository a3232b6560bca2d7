"""Hashflow: leaderboards over feeds of short messages, on Spark.

The library parses landed JSON feeds and line streams, selects statuses by
language, box, track terms and sentiment, and keeps all-time, windowed and
per-group leaderboards of hashtags and repeated message lines.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves stored tables and Structured Streaming.

Layout:

* ``hashflow.sources``   -- declared schemas and readers for tables, files and streams
* ``hashflow.functions`` -- column expressions (JSON typing, text splitting, sentiment)
* ``hashflow.operators`` -- relational operators over statuses, lines and boards
* ``hashflow.plans``     -- the end-to-end jobs, each taking ``(spark, data_dir)``
* ``hashflow.streaming`` -- running totals, checkpointed sinks and stateful folds
"""

__version__ = "0.1.0"
