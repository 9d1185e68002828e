"""Incremental ingestion and cleaning of keyed JSON sources on Spark.

The package turns raw API responses and SQL extracts into partitioned Parquet
zones and serving tables.  Every step is an ordinary ``DataFrame -> DataFrame``
function, so jobs compose through ``DataFrame.transform`` and Catalyst sees the
whole plan.

Subpackages:

* ``functions`` - column expressions (time parsing, windows, truncation, JSON).
* ``sources``   - readers for lake tables, raw responses, REST keys and JDBC.
* ``sinks``     - partitioned Parquet writes and versioned serving tables.
* ``operators`` - cleaning, unnesting, latest-row, ordinals, joins, sampling,
  profiling and high-water-mark state.
* ``plans``     - the weather jobs and reports built from those operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
