"""tidemark: a Spark-native analytics engine for code-hosting activity events.

Hourly archive lines are parsed into a nested Parquet lake, flattened into an
activity table, and rolled up into hourly star counts and a per-repository star
table. Reports (leaderboards, most active users and repositories, event-type mix,
daily trends) are lazy DataFrames over those tables.

Layout:

* ``functions`` -- column expressions (time keys, ids, links, predicates).
* ``operators`` -- pure ``DataFrame -> DataFrame`` transformations and reports.
* ``sources``   -- readers and writers for landing files, the lake, the activity
  table, hourly counts, staging and the versioned star table.
* ``plans``     -- end-to-end jobs over a folder of tables, one per report or load.
* ``streaming`` -- incremental versions of the loads on Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
