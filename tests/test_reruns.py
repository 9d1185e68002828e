"""Batch jobs run again on the same work folder.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aguacero.functions import json as J
from aguacero.operators import clean, incremental
from aguacero.plans import all_sources, hourly, sql_source
from aguacero.sources.tables import SCHEMAS, table_path

NOON = dt.datetime(2024, 6, 20, 12)


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(table_path(folder, name))


def response(fetch_id, place, hour, temp=1.0):
    """A response requested so that its window holds ``hour`` o'clock of 20 June."""
    entry = (0, f"2024-06-20 {hour:02d}:00", temp, 1, ("Sunny", 1), 1.0, 1.0, 0.0, 50.0, 0, temp, 0)
    day = ("2024-06-20", 0, (temp, temp, temp, ("Sunny",)), [entry])
    requested = dt.datetime(2024, 6, 20, hour, 30, tzinfo=dt.timezone.utc) + dt.timedelta(hours=2)
    return (fetch_id, 1, place, dt.date(2024, 6, 20), requested, 200, None,
            ((place, "R", "C", 1.0, 1.0, "2024-06-20 12:00"), ([day],)))


@pytest.fixture
def tables(spark, tmp_path):
    folder = str(tmp_path / "tables")
    write(spark, folder, "cursor_log", [(t, c, dt.datetime(2024, 6, 20, 9), i, NOON) for i, (t, c) in enumerate(
        [("history_fetches", "time"), ("sql_readings", "time_update")], 1)])
    write(spark, folder, "served_hourly", [(7, "Old", dt.datetime(2024, 6, 1), 3, 1.0, 1.0, 1.0, 1.0)])
    write(spark, folder, "history_fetches", [response(1, "A", 10), response(2, "B", 11)])
    return folder


def served(df):
    return sorted((r.localidad, r.hora) for r in df.collect())


def test_second_hourly_run_takes_only_new_hours(spark, tables, tmp_path):
    work = str(tmp_path / "work")
    assert served(hourly.hourly_history_run(spark, tables, work)) == [("A", 10), ("B", 11)]
    assert served(hourly.hourly_history_run(spark, tables, work)) == []
    write(spark, tables, "history_fetches", [response(3, "A", 13)])
    assert served(hourly.hourly_history_run(spark, tables, work)) == [("A", 13)]
    table = hourly.serving_hourly(spark, tables, work).read()
    assert served(table) == [("A", 10), ("A", 13), ("B", 11), ("Old", 3)]
    assert table.select("id").distinct().count() == 4


def test_silver_keeps_one_row_per_place_over_runs(spark, tables, tmp_path):
    work = str(tmp_path / "work")
    hourly.hourly_bronze_to_silver(spark, tables, work)
    write(spark, tables, "history_fetches", [response(3, "A", 13)])
    assert served(hourly.hourly_bronze_to_silver(spark, tables, work)) == [("A", 13), ("B", 11)]


def test_run_stopped_before_its_commit_leaves_no_copies(spark, tables, tmp_path, monkeypatch):
    work = str(tmp_path / "work")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental.CursorLog, "commit", stop)
        with pytest.raises(RuntimeError):
            hourly.hourly_history_run(spark, tables, work)
    assert served(hourly.hourly_history_run(spark, tables, work)) == [("A", 10), ("B", 11)]
    assert served(hourly.serving_hourly(spark, tables, work).read()) == [("A", 10), ("B", 11), ("Old", 3)]
    assert spark.read.parquet(f"{work}/bronze/hourly").count() == 2


def test_rerun_appends_no_served_key(spark, tables, tmp_path):
    work = str(tmp_path / "work")
    assert len(served(hourly.serve_hourly_append_new_only(spark, tables, work))) == 2
    assert served(hourly.serve_hourly_append_new_only(spark, tables, work)) == []


def test_second_sql_extract_returns_rows_past_the_new_cursor(spark, tables, tmp_path):
    work, columns = str(tmp_path / "work"), SCHEMAS["sql_readings"].split(", ")
    write(spark, tables, "db_columns", [("sql_readings", c.split(" ")[0], i, "text", None, "YES", None) for i, c in enumerate(columns, 1)])
    write(spark, tables, "db_constraints", [("pk", "sql_readings", "id", "PRIMARY KEY", None, None)])
    reading = lambda i, hour: (i, "A", NOON, dt.datetime(2024, 6, 20, hour), 1.0, 1.0, "Sunny")
    write(spark, tables, "sql_readings", [reading(1, 9), reading(2, 10), reading(3, 11)])
    ids = lambda: sorted(r.id for r in sql_source.sql_incremental_extract(spark, tables, work).collect())
    assert ids() == [2, 3]
    assert ids() == []
    write(spark, tables, "sql_readings", [reading(4, 11), reading(5, 12)])
    assert ids() == [5]
    assert spark.read.parquet(f"{work}/delta/sql_readings").count() == 3


def test_time_fill_is_a_wall_clock_value(spark):
    df = spark.createDataFrame([(None,)], "t timestamp_ntz")
    plan = clean.impute(df, {"t": dt.datetime(1900, 1, 1)})
    assert plan.select(F.col("t").cast("string")).first()[0] == "1900-01-01 00:00:00"


@pytest.mark.parametrize("text, valid", [('{"a":1}', True), (' {"a":1} ', True), ('{"a":1} xyz', False), ('{"a":1}{"b":2}', False),
                                         ('{"a":1},"end"', False), ("", False), ("[1", False)])
def test_only_whole_json_texts_parse(spark, text, valid):
    df = spark.createDataFrame([(text,)], "body string")
    assert df.select(J.parse_json("body").isNotNull()).first()[0] is valid


def test_inventory_accepts_keys_with_quotes(spark):
    df = spark.createDataFrame([("""{"it's": 1, "b": {"c": null}}""",)], "body string").select(J.parse_json("body").alias("v"))
    assert {r.path: (r.present, r.nulls) for r in J.field_inventory(df, "v").collect()} == {"it's": (1, 0), "b.c": (0, 1)}


def test_second_replay_moves_no_cursor(spark, tables, tmp_path):
    work = str(tmp_path / "work")
    log = lambda: sorted((r.batch_id, r.last_value) for r in spark.read.parquet(f"{work}/cursor_log").where("table_name = 'history_fetches'").collect())
    assert hourly.successive_runs_replay(spark, tables, work).count() == 2
    entries = log()
    assert len(entries) == 2 and hourly.successive_runs_replay(spark, tables, work).count() == 0 and log() == entries


def test_rows_of_a_stopped_run_are_replaced_after_a_merge(spark, tables, tmp_path, monkeypatch):
    work = str(tmp_path / "work")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental.CursorLog, "commit", stop)
        with pytest.raises(RuntimeError):
            hourly.hourly_history_run(spark, tables, work)
    hourly.served_hourly_merge(spark, tables, work)
    assert served(hourly.hourly_history_run(spark, tables, work)) == [("A", 10), ("B", 11)]
    assert served(hourly.serving_hourly(spark, tables, work).read()) == [("A", 10), ("B", 11), ("Old", 3)]


def test_consecutive_runs_take_each_hour_once(spark, tables, tmp_path):
    work, noon = str(tmp_path / "work"), dt.datetime(2024, 6, 20, 13, tzinfo=dt.timezone.utc)
    rows = lambda: sorted((r.run, r.localidad, r.hora) for r in hourly.consecutive_history_runs(spark, tables, work, noon).collect())
    assert rows() == [(1, "A", 10), (2, "B", 11)]
    assert rows() == []


def log_with(spark, path, *entries):
    return incremental.CursorLog.start(spark, str(path), spark.createDataFrame([(t, "c", v, i, NOON) for i, (t, v) in enumerate(entries, 1)], SCHEMAS["cursor_log"]))


def test_cursors_are_committed_all_together(spark, tmp_path):
    log = log_with(spark, tmp_path / "log", ("a", NOON), ("b", NOON))
    hour = dt.timedelta(hours=1)
    entries = lambda *rows: spark.createDataFrame(rows, "table_name string, incremental_column string, last_value timestamp_ntz")
    log.commit_all(entries(("b", "c", NOON), ("a", "c", NOON + hour), ("new", "c", NOON - hour)), ["table_name"])
    assert sorted((r.batch_id, r.table_name) for r in log.read().collect())[2:] == [(3, "a"), (4, "b"), (5, "new")]
    for bad in (NOON, None):
        with pytest.raises(Exception, match="cursor of a would move back or be null"):
            log.commit_all(entries(("b", "c", NOON + hour), ("a", "c", bad)), ["table_name"])
    log.commit_all(entries().limit(0), ["table_name"])
    assert log.read().count() == 5


def test_all_sources_are_stored_before_any_cursor_moves(spark, tables, tmp_path, monkeypatch):
    work, columns = str(tmp_path / "work"), SCHEMAS["sql_readings"].split(", ")
    write(spark, tables, "cursor_log", [("current_fetches", "current.last_updated", dt.datetime(2024, 6, 20, 9), 9, NOON)])
    write(spark, tables, "db_columns", [("sql_readings", c.split(" ")[0], i, "text", None, "YES", None) for i, c in enumerate(columns, 1)])
    write(spark, tables, "db_constraints", [("pk", "sql_readings", "id", "PRIMARY KEY", None, None)])
    write(spark, tables, "sql_readings", [(1, "A", NOON, dt.datetime(2024, 6, 20, 9), 1.0, 1.0, "Sunny")])
    body = '{"location": {"name": "A"}, "current": {"last_updated": "2024-06-20 11:15"}}'
    write(spark, tables, "current_fetches", [(1, 1, "A", NOON, 200, body, None, 1)] * 2)
    run = lambda: {r.table_name: (r["rows"], r.new_value.hour, r.new_value.minute) for r in all_sources.all_sources_incremental_run(spark, tables, work).collect()}
    cursors = lambda: spark.read.parquet(f"{work}/cursor_log").count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental.CursorLog, "commit_all", stop)
        with pytest.raises(RuntimeError):
            run()
    assert cursors() == 3
    assert run() == {"history_fetches": (2, 11, 0), "sql_readings": (0, 9, 0), "current_fetches": (1, 11, 15)}
    assert cursors() == 5 and spark.read.parquet(f"{work}/bronze/hourly").count() == 2
    assert run() == {"history_fetches": (0, 11, 0), "sql_readings": (0, 9, 0), "current_fetches": (0, 11, 15)} and cursors() == 5
