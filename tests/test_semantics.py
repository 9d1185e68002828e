"""Hand-worked cases for the operators, on small rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from aguacero.functions import numbers, times
from aguacero.operators import clean, combine, incremental, latest, sample
from aguacero.operators.ordinal import dense_ordinal, ordinal_full_outer_join
from aguacero.session import new_run_folder
from aguacero.sinks import lake
from aguacero.sinks.serving import ServingTable
from aguacero.sources import catalog

T = dt.datetime


def test_extraction_window_from_request_time(spark):
    df = spark.createDataFrame([(T(2024, 6, 22, 17, 2),), (T(2024, 6, 22, 17, 10),),
                                (T(2024, 6, 23, 2, 10),)], "at timestamp")
    start = times.window_start(spark, "at")
    rows = df.select(start.alias("s"), times.window_end(start).alias("e")).collect()
    assert [(r.s, r.e) for r in rows] == [
        (T(2024, 6, 22, 13, 57), T(2024, 6, 22, 14, 57)),
        (T(2024, 6, 22, 14, 5), T(2024, 6, 22, 15, 5)),
        (T(2024, 6, 22, 23, 5), T(2024, 6, 23, 0, 5))]


def test_time_texts_parse_or_give_null(spark):
    df = spark.createDataFrame([("2024-06-22 9:05",), ("2024-06-22 09:05",), ("2024-06-22 25:05",),
                                ("2024-06-22",), (None,), ("22/06/2024 09:05",)], "t string")
    got = [r[0] for r in df.select(times.parse_local_time("t")).collect()]
    assert got == [T(2024, 6, 22, 9, 5), T(2024, 6, 22, 9, 5), None, None, None, None]
    got = [r[0] for r in df.select(times.parse_minute_time("t")).collect()]
    assert got == [None, T(2024, 6, 22, 9, 5), None, None, None, None]


def test_truncation_toward_zero(spark):
    df = spark.createDataFrame([(-34.65,), (58.99,), (None,), (float("nan"),), (1e9,), (-0.5,)], "x double")
    got = [r[0] for r in df.select(numbers.truncate_to_smallint("x")).collect()]
    assert got == [-34, 58, None, None, None, 0]


def test_latest_row_null_time_wins(spark):
    df = spark.createDataFrame([("A", T(2024, 6, 22, 10), 1), ("A", T(2024, 6, 22, 11), 2),
                                ("B", T(2024, 6, 22, 9), 3), ("B", None, 4), (None, None, 5),
                                (None, T(2024, 1, 1), 6)], "k string, t timestamp_ntz, id int")
    got = latest.latest_per_key(df, ["k"], [*latest.nulls_latest("t"), F.col("id")])
    assert sorted((r.k or "", r.id) for r in got.collect()) == [("", 5), ("A", 2), ("B", 4)]


def test_gated_null_handling_both_ways(spark):
    fills = {"temp": -1.0}
    a = spark.createDataFrame([("A", None), (None, 5.0)], "place string, temp double")
    assert [tuple(r) for r in clean.gated_null_handling(a, "place", ["place"], fills).collect()] == [("A", -1.0)]
    b = spark.createDataFrame([("A", None), ("B", 5.0)], "place string, temp double")
    assert sorted(tuple(r) for r in clean.gated_null_handling(b, "place", ["place"], fills).collect()) == \
        [("A", None), ("B", 5.0)]


def test_conversion_quarantines_the_failing_column(spark):
    df = spark.createDataFrame([("2024-06-22 09:05:00", -34.65), ("bad", 1.0), (None, 1e9), (None, None)],
                               "t string, lat double")
    good, bad = clean.convert(df, {"t": times.parse_second_time, "lat": numbers.truncate_to_smallint})
    assert sorted((tuple(r) for r in good.collect()), key=str) == [(None, None), (T(2024, 6, 22, 9, 5), -34)]
    assert sorted(r.failed_column for r in bad.collect()) == ["lat", "t"]


def test_keyed_update_replaces_only_filled_cells(spark):
    base = spark.createDataFrame([("A", 1.0, 2.0), ("B", 3.0, 4.0), (None, 0.0, 0.0)], "k string, a double, b double")
    delta = spark.createDataFrame([("A", 9.0, None), ("C", 7.0, 7.0)], "k string, a double, b double")
    got = combine.keyed_update(base, delta, {"k": delta["k"]}, {"a": "a", "b": "b"})
    assert sorted(tuple(r) for r in got.collect() if r.k) == [("A", 9.0, 2.0), ("B", 3.0, 4.0)]
    assert got.count() == 3


def test_ordinal_join_pads_shorter_side(spark):
    left = spark.createDataFrame([("a",), ("c",), ("b",)], "l string")
    right = spark.createDataFrame([("y",), ("x",)], "r string")
    got = ordinal_full_outer_join(left, [F.col("l")], right, [F.col("r")]).orderBy("ordinal")
    assert [tuple(r) for r in got.collect()] == [(0, "a", "x"), (1, "b", "y"), (2, "c", None)]


def test_dense_ordinal_has_no_gaps_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(13)
    got = dense_ordinal(df, [F.col("v")], partitions=7).collect()
    assert sorted(r.ordinal for r in got) == list(range(5000))
    assert all(r.ordinal == r.v for r in got)


def test_exact_sample_counts_and_ignores_partitioning(spark):
    df = spark.range(0, 11).withColumnRenamed("id", "k")
    assert sample.exact_sample(df, 0.5, 1, ["k"]).count() == 6
    assert sample.inject_duplicates(df, 0.5, 1, ["k"]).count() == 17
    assert sample.inject_duplicates(df, 0.3, 1, ["k"]).count() == 14
    big = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = {r.k for r in sample.exact_sample(big.repartition(3), 0.3, 1, ["k"]).collect()}
    b = {r.k for r in sample.exact_sample(big.repartition(11), 0.3, 1, ["k"]).collect()}
    assert a == b and len(a) == 600


def test_round_half_up():
    assert sample.round_half_up(0.5, 11) == 6
    assert sample.round_half_up(0.3, 5) == 2
    assert sample.round_half_up(0.3, 15) == 5


def test_bernoulli_sample_is_seeded_and_near_rate(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "k")
    a = sample.bernoulli_sample(df.repartition(5), 0.1, 7, ["k"])
    b = sample.bernoulli_sample(df.repartition(2), 0.1, 7, ["k"])
    n = a.count()
    assert abs(n - 2000) <= 4 * math.sqrt(0.09 * 20000)
    assert {r.k for r in a.collect()} == {r.k for r in b.collect()}


def test_inject_nulls_blanks_at_most_the_draws(spark):
    df = spark.createDataFrame([(i, f"p{i}", float(i)) for i in range(11)], "id long, p string, v double")
    out = sample.inject_nulls(df, 20, 3, "id")
    again = sample.inject_nulls(df, 20, 3, "id")
    assert out.count() == 11
    orig = {r.p: r for r in df.collect()}
    got = out.collect()
    changed = 0
    for r in got:
        key = r.p if r.p is not None else None
        if key is None:
            changed += 1
            continue
        changed += sum(1 for a, b in zip(r, orig[key]) if a != b)
    assert changed <= 20
    assert sorted(map(str, got)) == sorted(map(str, again.collect()))


def _log(spark, rows):
    path = new_run_folder(spark, "test_cursor") + "/log"
    df = spark.createDataFrame(rows, "table_name string, incremental_column string, last_value timestamp_ntz, "
                                     "batch_id bigint, committed_at timestamp")
    return incremental.CursorLog.start(spark, path, df)


def test_incremental_batch_protocol(spark):
    log = _log(spark, [("t", "time", T(2024, 6, 22, 22), 1, T(2024, 6, 23))])
    rows = spark.createDataFrame([(T(2024, 6, 22, 21),), (T(2024, 6, 22, 22),), (T(2024, 6, 22, 23),), (None,)],
                                 "time timestamp_ntz")
    cur = log.current("t")
    delta = rows.where(incremental.past("time", cur.last_value))
    assert [r.time for r in delta.collect()] == [T(2024, 6, 22, 23)]
    log.commit("t", "time", delta.agg(F.max("time")).first()[0])
    cur = log.current("t")
    assert cur.last_value == T(2024, 6, 22, 23) and cur.batch_id == 2
    assert rows.where(incremental.past("time", cur.last_value)).count() == 0


def test_cursor_advance_rules(spark):
    log = _log(spark, [("t", "time", T(2024, 6, 22, 23), 1, T(2024, 6, 23))])
    with pytest.raises(incremental.CursorError):
        log.commit("t", "time", T(2024, 6, 22, 22))
    log.commit("t", "time", T(2024, 6, 22, 23))
    with pytest.raises(incremental.CursorError):
        log.commit("t", "time", None)
    with pytest.raises(incremental.CursorError):
        log.current("other")


def test_advance_verdicts_keep_previous_after_rejection(spark):
    df = spark.createDataFrame([
        ("a", T(2024, 1, 2), 1), ("a", T(2024, 1, 1), 2), ("a", T(2024, 1, 2), 3), ("a", None, 4),
        ("a", T(2024, 1, 3), 5), ("b", None, 6), ("b", T(2024, 1, 1), 7)],
        "table_name string, last_value timestamp_ntz, batch_id long")
    got = {r.batch_id: (r.previous, r.verdict) for r in incremental.advance_verdicts(df).collect()}
    assert got == {1: (None, "first"), 2: (T(2024, 1, 2), "rejected"), 3: (T(2024, 1, 2), "accepted"),
                   4: (T(2024, 1, 2), "rejected"), 5: (T(2024, 1, 2), "accepted"),
                   6: (None, "rejected"), 7: (None, "first")}


def test_partition_rewrite_keeps_untouched_partitions(spark):
    path = new_run_folder(spark, "test_rewrite")
    first = spark.createDataFrame([(1, 1, "a"), (2, 2, "b")], "id int, hour int, v string")
    lake.write_partitioned(first, path, ["hour"])
    lake.write_partitioned(spark.createDataFrame([(3, 2, "c")], "id int, hour int, v string"), path, ["hour"])
    got = sorted(tuple(r) for r in lake.read_zone(spark, path, "id int, v string, hour int").collect())
    assert got == [(1, "a", 1), (3, "c", 2)]


def test_partition_values_round_trip_as_text(spark):
    path = new_run_folder(spark, "test_names")
    names = ["San Ébano", "007", "a, b", " Lead", "UPPER", "x=y", "a/b"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, name string")
    lake.write_partitioned(df, path, ["name"])
    got = sorted(tuple(r) for r in lake.read_zone(spark, path, "id int, name string").collect())
    assert got == sorted(enumerate(names))


def test_serving_appends_get_new_ids(spark):
    table = ServingTable(spark, new_run_folder(spark, "test_serving"), "id bigint, k string, v double")
    assert table.create_if_absent()
    assert not table.create_if_absent()
    rows = spark.createDataFrame([(None, f"k{i}", float(i)) for i in range(11)], "id bigint, k string, v double")
    table.append(rows, [F.col("k")])
    table.append(rows, [F.col("k")])
    got = table.read().collect()
    assert len(got) == 22 and len({r.id for r in got}) == 22 and min(r.id for r in got) == 1
    fresh = combine.new_keys_only(rows, table.read(), ["k"])
    assert fresh.count() == 0


def test_catalog_unknown_table_is_an_error(spark):
    cols = spark.createDataFrame([("t", "a", 1, "integer", None, "NO", None)],
                                 "table_name string, column_name string, ordinal_position int, data_type string, "
                                 "character_maximum_length int, is_nullable string, column_default string")
    cons = spark.createDataFrame([("pk", "t", "a", "PRIMARY KEY", None, None)],
                                 "constraint_name string, table_name string, column_name string, "
                                 "constraint_type string, foreign_table string, foreign_column string")
    cat = catalog.column_catalog(cols, cons)
    assert catalog.columns_of(cat, "t") == ["a"]
    assert cat.first().primary_key is True
    with pytest.raises(catalog.UnknownTableError):
        catalog.columns_of(cat, "missing")
