"""larkspur: Spark-native analytics jobs for an online shop's raw data.

The package is split by concern:

* ``sources``   - table loading, typed CSV reads, partitioned writes, file ingestion.
* ``functions`` - column expressions (dates in UTC, parsing, text cleaning, hashing).
* ``operators`` - generic DataFrame-in, DataFrame-out building blocks (sessions,
  streaks, intervals, ranking, graphs, change data, data quality).
* ``plans``     - the named jobs over the shop tables, each with reference SQL.
* ``streaming`` - Structured Streaming jobs and their sinks.
"""

__version__ = "0.1.0"
