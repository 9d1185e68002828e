"""The as-of join and the hours of places in other zones.  All input is made up for the tests."""

import datetime as dt
import random

from aguacero.operators.asof import latest_known
from aguacero.plans import local_hours
from aguacero.sources.tables import SCHEMAS, table_path

NOON = dt.datetime(2024, 6, 20, 12, tzinfo=dt.timezone.utc)


def test_latest_known_value_equals_a_search_of_all(spark):
    rng = random.Random(6)
    when = lambda: NOON + dt.timedelta(hours=rng.randrange(200))
    values = [(i, rng.choice("abc"), when(), rng.choice([None, i])) for i in range(120)]
    rows = [(i, rng.choice("abcd"), when()) for i in range(200)]
    out = latest_known(spark.createDataFrame(rows, "row long, k string, t timestamp"), spark.createDataFrame(values, "id long, k string, t timestamp, v long"),
                       by="k", at="t", value="v", tie="id").collect()
    expected = {}
    for i, k, t in rows:
        known = [(at, n, v) for n, key, at, v in values if key == k and at <= t and v is not None]
        expected[i] = max(known)[2] if known else None
    assert {r.row: r.v for r in out} == expected and len(out) == 200 and len(set(expected.values())) > 30


def test_places_get_the_hour_of_their_own_clock(spark, tmp_path):
    """A place in UTC+2, one that moves from UTC-4 to UTC-3 at noon, and one whose offset is unknown."""
    body = lambda offset: f'{{"location": {{"name": "x", "tz_offset_min": {offset}}}}}'
    before, after = NOON - dt.timedelta(days=3), NOON + dt.timedelta(minutes=30)
    answers = [(1, 1, "east", before, 200, body(120), None, 1), (2, 1, "moves", before, 200, body(-240), None, 1), (3, 1, "moves", NOON, 200, body(-180), None, 1),
               (4, 1, "east", NOON, 200, body("null"), None, 1), (5, 1, "none", after, 200, body(0), None, 1), (6, 1, "east", NOON, 500, body(0), None, 1)]
    spark.createDataFrame(answers, SCHEMAS["current_fetches"]).write.parquet(table_path(str(tmp_path), "current_fetches"))
    hours = [(0, f"2024-06-20 {h:02d}:00", 1.0, 1, ("Sunny", 1), 1.0, 1.0, 0.0, 50.0, 0, 1.0, 0) for h in range(24)]
    doc = lambda q: ((q, "R", "C", 1.0, 1.0, "2024-06-20 12:00"), ([("2024-06-20", 0, (1.0, 1.0, 1.0, ("Sunny",)), hours)],))
    fetches = [(i, 1, q, dt.date(2024, 6, 20), t, 200, None, doc(q)) for i, (q, t) in enumerate(
        [("east", NOON), ("moves", NOON - dt.timedelta(minutes=1)), ("moves", NOON), ("none", NOON)])]
    spark.createDataFrame(fetches, SCHEMAS["history_fetches"]).write.parquet(table_path(str(tmp_path), "history_fetches"))
    out = local_hours.local_hours_to_bronze(spark, str(tmp_path), str(tmp_path / "work")).orderBy("fetch_id", "time").collect()
    assert [(r.fetch_id, r.offset_min, r.update_hour) for r in out] == [(0, 120, 14), (1, -240, 8), (2, -180, 9), (3, -180, 9)]
