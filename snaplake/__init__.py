"""snaplake: daily crypto-listing snapshots to a partitioned lake, models and market analytics on Spark.

Layout:

* ``sources``   - reading landed responses and lake tables; file, catalog and JDBC sinks.
* ``functions`` - column-expression builders (time parsing, surrogate keys, currency pick).
* ``operators`` - reusable DataFrame operators (latest filters, top-k, skew-safe row lags).
* ``plans``     - the jobs: normalisation, staging, facts, marts, quality checks, analytics.
* ``streaming`` - Structured Streaming versions of ingestion and quote maintenance.

Every transformation is a pure ``DataFrame -> DataFrame`` function; paths, dates and clocks are
arguments. Each job also has a ``run_*`` entry taking ``(spark, root)`` where ``root`` is the folder
holding the input tables as ``<name>.parquet``.
"""

__version__ = "0.1.0"
