"""Completed hourly series and spells of rain, on small rows with known answers."""

import datetime as dt

from aguacero.plans import series

NAN = float("nan")


def hour(n):
    return dt.datetime(1970, 1, 1) + dt.timedelta(hours=n)


def test_gaps_are_interpolated_between_known_values(spark):
    rows = spark.createDataFrame(
        [("A", -2, 10.0, None, 1.0, 0.5), ("A", 2, 18.0, 5.0, NAN, None), ("A", 3, None, 6.0, 3.0, 0.0), ("a", 7, None, None, None, NAN)],
        "localidad string, hour bigint, temp_c double, presion_mb double, humedad double, precip_mm double")
    got = sorted(tuple(r) for r in series.completed(rows).collect())
    assert got == [
        ("A", hour(-2), True, 10.0, None, 1.0, 0.5), ("A", hour(-1), False, 12.0, None, 1.4, None),
        ("A", hour(0), False, 14.0, None, 1.8, None), ("A", hour(1), False, 16.0, None, 2.2, None),
        ("A", hour(2), True, 18.0, 5.0, 2.6, None), ("A", hour(3), True, None, 6.0, 3.0, 0.0),
        ("a", hour(7), True, None, None, None, None)]


def test_spells_go_on_over_midnight_and_end_at_gaps(spark, monkeypatch):
    day = dt.date(2024, 6, 1)
    rows = [("A", day, 22, 1.0), ("A", day, 23, 2.0), ("A", dt.date(2024, 6, 2), 0, 0.5), ("A", dt.date(2024, 6, 2), 1, 0.0),
            ("A", dt.date(2024, 6, 2), 2, 4.0), ("A", dt.date(2024, 6, 2), 4, 1.0), ("B", day, 5, NAN), ("B", day, 6, None)]
    given = spark.createDataFrame(rows, "localidad string, fecha date, hora int, precip_mm double")
    monkeypatch.setattr(series, "latest_revisions", lambda *_: given)
    at = lambda d, h: dt.datetime(2024, 6, d, h)
    assert sorted(tuple(r) for r in series.rain_spells(spark, "").collect()) == [
        ("A", at(1, 22), at(2, 0), 3, 3.5, 2.0), ("A", at(2, 2), at(2, 2), 1, 4.0, 4.0), ("A", at(2, 4), at(2, 4), 1, 1.0, 1.0)]
