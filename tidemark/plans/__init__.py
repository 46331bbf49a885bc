"""End-to-end jobs over a folder of tables (``<folder>/<table>.parquet``).

Each job takes ``(spark, folder)`` plus keyword parameters with defaults and
returns a DataFrame; jobs that write take an optional output folder and
default to a new one under the session's checkpoint directory.
"""
