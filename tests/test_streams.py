"""Streams resumed from their checkpoint equal the batch jobs over the same rows."""

from pyspark.sql import functions as F

from aguacero.plans import current, hourly
from aguacero.session import new_run_folder
from aguacero.sources.tables import read_table
from aguacero.streaming import jobs
from tests.compare import normalized


def _land(df, folder, name):
    df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}")


def test_history_stream_resumes_without_loss_or_duplicates(spark, sf001):
    landing = new_run_folder(spark, "test_landing")
    fetches = read_table(spark, sf001, "history_fetches")
    _land(fetches.where(F.col("fetch_id") % 2 == 0), landing, "part1")
    work = new_run_folder(spark, "test_history_stream")
    source = f"{landing}/*/*.parquet"
    first = jobs.history_ingest_stream(spark, sf001, work, source=source).count()
    _land(fetches.where(F.col("fetch_id") % 2 == 1), landing, "part2")
    out = jobs.history_ingest_stream(spark, sf001, work, source=source)
    batch = hourly.history_to_bronze(spark, sf001).select(
        "fetch_id", "hour_pos", F.col("location_name").alias("localidad"), "time", "temp_c",
        "pressure_mb", "precip_mm", "humidity", "update_date", "update_hour")
    rows = out.collect()
    assert 0 < first < len(rows)
    assert normalized(rows) == normalized(batch.collect())


def test_latest_place_stream_resumes(spark, sf001):
    landing = new_run_folder(spark, "test_landing")
    raw = read_table(spark, sf001, "current_fetches")
    cut = raw.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    _land(raw.where(F.col("run_id") <= cut), landing, "part1")
    work = new_run_folder(spark, "test_latest_stream")
    source = f"{landing}/*/*.parquet"
    jobs.latest_place_stream(spark, sf001, work, source=source).count()
    _land(raw.where(F.col("run_id") > cut), landing, "part2")
    out = jobs.latest_place_stream(spark, sf001, work, source=source)
    assert normalized(out.collect()) == normalized(current.current_bronze_to_silver(spark, sf001).collect())


def test_latest_places_over_many_small_batches(spark, sf001, monkeypatch):
    """Versions with changed places only, and whole ones between them, add up to the latest rows."""
    monkeypatch.setattr(jobs, "WHOLE_EVERY", 2)
    landing = new_run_folder(spark, "test_landing")
    read_table(spark, sf001, "current_fetches").repartition(5, "run_id").write.parquet(f"{landing}/parts")
    work = new_run_folder(spark, "test_latest_stream")
    out = jobs.latest_place_stream(spark, sf001, work, source=f"{landing}/*/*.parquet", max_files_per_trigger=1)
    assert len(jobs._versions(spark, f"{work}/latest/current")) == 5
    assert normalized(out.collect()) == normalized(current.clean_snapshot(current.snapshot_rows(spark, sf001)).collect())
