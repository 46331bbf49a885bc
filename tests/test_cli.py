import pytest
from pyspark.sql import functions as F

from tidemark.__main__ import jobs, main
from tidemark.functions import archive_hour_of_file
from tidemark.operators import ingest
from tidemark.sources.lake import hour_texts
from tidemark.tables import read_table
from tidemark.sources import StarTable, read_hourly_counts


def test_cli_lists_jobs_and_writes_a_result(spark, sf001, tmp_path):
    available = jobs()
    assert {"most_starred_repos", "landing_ingest", "top_actors", "star_backfill"} <= available.keys()
    out = str(tmp_path / "top")
    main(["top_actors", sf001, "--out", out])
    assert spark.read.parquet(out).count() == 10


def malformed_files(spark, folder):
    parsed = ingest.parse_lines(read_table(spark, folder, "landing_lines"), ingest.VALIDITY_ONLY)
    return ingest.bad_files(parsed, (ingest.MALFORMED_JSON,))


def test_hourly_runs_continue_from_the_stored_star_table(spark, sf001, tmp_path):
    out = str(tmp_path / "stars")
    lines = read_table(spark, sf001, "landing_lines").where(F.col("line").contains('"WatchEvent"'))
    hours = lines.select(archive_hour_of_file("file_name").alias("archive_hour"), "file_name").distinct()
    good = hours.join(malformed_files(spark, sf001), "file_name", "left_anti").orderBy("archive_hour").limit(2)
    for hour in [f"{text}:00:00Z".replace(" ", "T") for text in hour_texts(good)]:
        main(["hourly_star_ingest", sf001, "--set", f"hour={hour}", "--set", f"out={out}", "--show", "1"])
    counts = read_hourly_counts(spark, f"{out}/watch_counts")
    latest = counts.groupBy("name").agg(F.max_by("watch_count", "archive_hour").alias("published"))
    assert counts.select("archive_hour").distinct().count() == 2
    stored = StarTable(spark, f"{out}/star_table").read()
    assert latest.join(stored, "name").where("published = watch_count").count() == latest.count()


def test_parameters_are_checked(sf001):
    with pytest.raises(SystemExit, match="start"):
        main(["top_actors", sf001, "--set", "begin=2025-03-01"])
