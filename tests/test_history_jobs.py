"""History jobs and profiles against rows worked out by hand.  All input is made up for the tests."""

import datetime as dt
from bisect import bisect_left, bisect_right

from aguacero.plans import current, hourly
from aguacero.sources.tables import SCHEMAS, table_path

T = dt.datetime
DAY = T(2024, 6, 20)


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(folder, name))


def response(fetch_id, run_id, place, requested, *hours):
    """A response with hour entries ``(time text, temperature)``."""
    entries = [(0, time, temp, 1, ("Sunny", 1), 1.0, None, 0.5, 50.0, 0, temp, 0) for time, temp in hours]
    doc = ((place, "R", "C", 1.0, 1.0, "2024-06-20 12:00"), ([("2024-06-20", 0, (1.0, 1.0, 1.0, ("Sunny",)), entries)],))
    return (fetch_id, run_id, place, DAY.date(), requested.replace(tzinfo=dt.timezone.utc), 200, None, doc)


def test_merge_takes_the_latest_revision_and_keeps_what_it_leaves_null(spark, tmp_path):
    folder, work = str(tmp_path / "tables"), str(tmp_path / "work")
    write(spark, folder, "served_hourly", [
        (1, "A", DAY, 9, 0.0, 7.0, 0.0, 0.0), (2, "A", DAY, 9, None, None, None, None), (3, None, DAY, 9, 0.0, 0.0, 0.0, 0.0),
        (5, "a", DAY, 9, 0.0, 0.0, 0.0, 0.0)])
    write(spark, folder, "history_fetches", [
        response(2, 1, "A", T(2024, 6, 20, 13), ("2024-06-20 09:00", 2.0), ("2024-06-20 09:30", 3.0)),
        response(1, 1, "A", T(2024, 6, 20, 13), ("2024-06-20 09:00", 1.0)),
        response(3, 1, "A", T(2024, 6, 20, 12), ("2024-06-20 09:00", 9.0), ("2024-06-20 10:00", None), (None, 8.0))])
    expected = [(1, "A", DAY, 9, 3.0, 7.0, 0.5, 50.0), (2, "A", DAY, 9, 3.0, None, 0.5, 50.0), (3, None, DAY, 9, 0.0, 0.0, 0.0, 0.0),
                (5, "a", DAY, 9, 0.0, 0.0, 0.0, 0.0), (6, "A", DAY, 10, None, None, 0.5, 50.0)]
    for _ in range(2):
        assert [tuple(r) for r in hourly.served_hourly_merge(spark, folder, work).orderBy("id").collect()] == expected


def test_replayed_runs_go_on_from_the_cursor_of_earlier_ones(spark, tmp_path):
    folder, work = str(tmp_path / "tables"), str(tmp_path / "work")
    write(spark, folder, "cursor_log", [("history_fetches", "time", T(2024, 6, 20, 9), 4, DAY)])
    # Requests at 13:05, 14:05 and 15:05 UTC ask for the local hours 10, 11 and 12.
    at = lambda hour: T(2024, 6, 20, hour, 5)
    write(spark, folder, "history_fetches", [
        response(1, 30, "A", at(13), ("2024-06-20 10:00", 1.0), ("2024-06-20 11:30", 1.0)),
        response(2, 10, "A", at(15), ("2024-06-20 12:00", 1.0)),
        response(3, 20, "B", at(14), ("2024-06-20 11:00", 1.0)), response(4, 10, "B", at(13) + dt.timedelta(hours=2, minutes=1)),
        response(5, 40, "C", at(15) + dt.timedelta(minutes=1), ("2024-06-20 12:01", 1.0)),
        response(6, 40, "C", at(15), ("2024-06-20 12:00", 1.0), ("2024-06-20 12:02", 1.0))])
    rows = hourly.successive_runs_replay(spark, folder, work).orderBy("fetch_id", "hour_pos").collect()
    time = lambda *clock: T(2024, 6, 20, *clock)
    assert [(r.run_id, r.fetch_id, r.time, r.cursor_before) for r in rows] == [
        (30, 1, time(10), time(9)), (10, 2, time(12), time(11)), (20, 3, time(11), time(10)), (40, 5, time(12, 1), time(12)),
        (40, 6, time(12, 2), time(12))]
    log = spark.read.parquet(f"{work}/cursor_log").where("batch_id > 4").orderBy("batch_id").collect()
    assert [(r.batch_id, r.last_value) for r in log] == [(5, time(10)), (6, time(11)), (7, time(12)), (8, time(12, 2))]
    late = hourly.late_rows_report(spark, folder, str(tmp_path / "late")).collect()
    assert [(r.fetch_id, r.hour_pos, r.reason) for r in late] == [(6, 0, "not_after_cursor")]


def test_approximate_profile_stays_near_exact_values(spark, sf001):
    rows = current.snapshot_rows(spark, sf001).toPandas()
    profile = {r.column_name: r for r in current.column_profile_approx(spark, sf001).collect()}
    assert set(profile) == set(rows.columns)
    for name, r in profile.items():
        values = rows[name].dropna()
        exact = values.nunique()
        assert r.non_null == len(values)
        assert abs(r.approx_distinct - exact) <= (0.05 * exact if exact >= 20 else 1)
        if values.dtype.kind not in "if":
            assert r.approx_median is None
        elif len(values):
            ordered, middle = sorted(values), (len(values) + 1) / 2
            first, last = bisect_left(ordered, r.approx_median) + 1, bisect_right(ordered, r.approx_median)
            assert first <= last and first - 0.01 * len(values) <= middle <= last + 0.01 * len(values)
