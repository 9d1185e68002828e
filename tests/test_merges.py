"""Merges into serving tables and the fields that reports read.  All rows are made up for the tests."""

import datetime as dt
import json

from aguacero.plans import current, hourly, legacy
from aguacero.sources.tables import SCHEMAS, table_path

T = dt.datetime
AT = T(2024, 6, 20, 12, tzinfo=dt.timezone.utc)


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(folder, name))


def snapshot(fetch_id, place, time):
    body = {"location": {"name": place, "region": "R", "country": "C", "lat": 1.9, "lon": -2.9, "localtime": time},
            "current": {"last_updated": time, "condition": {"text": "Sunny"}}}
    return (fetch_id, 1, place, AT, 200, json.dumps(body), None, 5)


def test_snapshot_merge_renews_inserts_and_never_goes_back(spark, tmp_path):
    folder, work = str(tmp_path / "tables"), str(tmp_path / "work")
    served = lambda id, place, time: (id, place, "old", "old", time, 0, 0, "old")
    write(spark, folder, "served_current", [
        served(1, "A", T(2024, 6, 20, 9)), served(2, "A", None), served(3, "B", T(2024, 6, 21)), served(4, None, None),
        served(9, "a", T(2024, 6, 20, 9))])
    write(spark, folder, "current_fetches", [
        snapshot(1, "A", "2024-06-20 9:00"), snapshot(1, "A", "2024-06-20 9:00"), snapshot(2, "B", "2024-06-20 9:00"),
        snapshot(3, "New", "2024-06-20 9:00")])
    expected = [(1, "A", "R", 1, -2), (2, "A", "R", 1, -2), (3, "B", "old", 0, 0), (4, None, "old", 0, 0),
                (9, "a", "old", 0, 0), (10, "New", "R", 1, -2)]
    for _ in range(2):
        merged = current.served_current_merge(spark, folder, work).orderBy("id").collect()
        assert [(r.id, r.localidad, r.region, r.latitud, r.longitud) for r in merged] == expected


def test_legacy_readings_fill_only_unserved_hours(spark, tmp_path):
    folder, work = str(tmp_path / "tables"), str(tmp_path / "work")
    reading = lambda id, place, time, temp: (id, place, T(2024, 6, 20), time, temp, None, "x")
    write(spark, folder, "sql_readings", [
        reading(1, "Lima", T(2024, 6, 20, 9, 5), 1.0), reading(2, " LIMA ", T(2024, 6, 20, 9, 50), 2.0),
        reading(3, "Lima", T(2024, 6, 20, 10), 3.0), reading(4, "Lima", T(2024, 6, 20, 11), None),
        reading(5, None, T(2024, 6, 20, 9), 5.0), reading(6, "Lima", None, 6.0),
        reading(7, "b", T(2024, 6, 20, 9), 7.0), reading(8, "B", T(2024, 6, 20, 9), 8.0)])
    write(spark, folder, "served_hourly", [(7, "lima ", T(2024, 6, 20), 10, 0.0, 0.0, 0.0, 0.0)])
    rows = legacy.legacy_readings_to_served(spark, folder, work).orderBy("id").collect()
    day = T(2024, 6, 20)
    assert [tuple(r) for r in rows] == [(8, "B", day, 9, 8.0, -1.0, -1.0, -1.0), (9, "Lima", day, 9, 2.0, -1.0, -1.0, -1.0),
                                        (10, "Lima", day, 11, -1.0, -1.0, -1.0, -1.0)]
    assert legacy.legacy_readings_to_served(spark, folder, work).count() == 0


def test_reports_read_only_the_fields_they_need(spark, sf001):
    for job in (hourly.missing_hours_report, hourly.run_delta_counts):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema" in plan and "temp_c" not in plan and "wind_kph" not in plan
