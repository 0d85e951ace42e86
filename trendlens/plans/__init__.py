"""Named analytics jobs.  Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the service's tables as ``<name>.parquet``.
Modules hold, beside some jobs, DuckDB SQL stating the same result
(``*_SQL`` constants) over views named after the tables; the tests compare the
two.
"""
