"""trendlens: trending-items analytics for shop browse and search events on Spark.

The package turns raw browse and search events (from a message topic or an
event archive) into windowed counts, repeatable top-N leaderboards, category
and platform breakdowns, and latency/throughput reports.  Every operator is a
plain ``DataFrame -> DataFrame`` function built from Spark's own expressions,
so one definition serves batch tables and Structured Streaming.

Sub-packages:

* ``functions`` - column expressions: wire-time parsing, JSON payload codec,
  exact half-even rounding, window arithmetic.
* ``sources``   - typed readers and idempotent writers for archives, topic
  messages, dictionaries, snapshots and logs.
* ``operators`` - counting, windowing, ranking, latency, run-log, board and
  sampling operators.
* ``plans``     - the named analytics jobs, each ``(spark, data_dir) -> DataFrame``.
* ``streaming`` - Structured Streaming jobs (leaderboards, window counts,
  latency monitor) and the exact batch evaluation of their micro-batch
  semantics over a recorded topic.
"""

__version__ = "0.1.0"
