"""Merged places, rebuilt ranges, compacted loads, partition skipping and balanced reads."""

import datetime as dt

import duckdb
import pytest

from aguacero.functions import times
from aguacero.operators import combine
from aguacero.plans import hourly, upkeep
from aguacero.sinks import lake
from aguacero.sinks.loads import LoadedTable
from aguacero.sources import jdbc
from pyspark.sql import functions as F

DAY = dt.datetime(2024, 6, 1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_places_typed_differently_are_merged(spark):
    later = DAY + dt.timedelta(days=1)
    places = spark.createDataFrame(
        [(5, " Bélen ,  Chile", False, DAY), (2, "BÉLEN,chile ", True, later), (9, "bélen\t, chile", None, DAY), (9, "bélen\t, chile", None, DAY),
         (3, "Belen, Chile", True, later), (4, "Bélen Chile", None, None), (6, None, True, DAY), (7, None, False, DAY), (8, " ", False, DAY), (1, "", False, None)],
        "place_id bigint, q string, active boolean, added_at timestamp")
    merged = upkeep.merged_places(places)
    assert {r.place_id: (r.active, r.merged_ids) for r in merged.collect()} == {
        5: (True, [2, 9]), 3: (True, []), 4: (False, []), 6: (True, []), 7: (False, []), 8: (False, [1])}
    assert all(r.merged_ids == [] for r in upkeep.merged_places(merged).collect())


def test_rebuilding_a_range_again_changes_only_ids(spark, sf001, tmp_path):
    first = rows_of(upkeep.served_range_rebuild(spark, sf001, str(tmp_path)).drop("id"))
    again = upkeep.served_range_rebuild(spark, sf001, str(tmp_path))
    assert rows_of(again.drop("id")) == first
    removed = spark.read.parquet(f"{tmp_path}/removed/served_hourly/version=1")
    served = spark.read.parquet(f"{sf001}/served_hourly.parquet")
    assert removed.count() > 0 and rows_of(removed.select("id")) == rows_of(served.join(again, "id", "left_anti").select("id"))


def loaded(spark, path):
    return LoadedTable(spark, str(path), "v int, time timestamp_ntz, update_date date, update_hour int", ["update_date", "update_hour"])


def hours(spark, *numbers):
    rows = spark.createDataFrame([(n, DAY + dt.timedelta(hours=n % 50)) for n in numbers], "v int, time timestamp_ntz")
    return rows.withColumns({"update_date": times.date_part("time"), "update_hour": times.hour_part("time")})


def test_compaction_keeps_every_row_and_can_be_stopped(spark, tmp_path):
    table = loaded(spark, tmp_path / "t")
    assert table.read().count() == 0 and not table.compact()
    for number in (1, 2, 2):
        table.add(hours(spark, *range(100), 7, number), number)
    given = rows_of(table.read())
    assert len(given) == 204
    (tmp_path / "t" / "upto=2").mkdir()  # what a stopped compaction leaves
    assert rows_of(table.read()) == given
    assert table.compact() and not table.compact() and not table.add(hours(spark, 1), 2)
    assert rows_of(table.read()) == given
    files = table.read(with_file=True).groupBy("update_date", "update_hour").agg(F.count_distinct("_file").alias("n"))
    assert files.where("n <> 1").isEmpty() and files.count() == 50
    table.add(hours(spark, 3), 3)
    assert table.read().count() == 205 and table.compact() and table.read().count() == 205


@pytest.mark.parametrize("start, end", [(3, 5), (20, 30), (0, 49), (60, 70)])
def test_time_ranges_read_only_their_partitions(spark, tmp_path, start, end):
    path = str(tmp_path / "zone")
    lake.write_partitioned(hours(spark, *range(50)), path, ["update_date", "update_hour"])
    zone = lake.read_zone(spark, path, "v int, time timestamp_ntz, update_date date, update_hour int")
    for n in set(range(50)) - set(range(start, end + 1)):
        time = DAY + dt.timedelta(hours=n)
        # made up for the test: a file that fails any read of its partition
        (tmp_path / "zone" / f"update_date={time:%Y-%m-%d}" / f"update_hour={time.hour}" / "broken.parquet").write_text("no Parquet")
    found = lake.in_hours(zone, DAY + dt.timedelta(hours=start), DAY + dt.timedelta(hours=end))
    assert sorted(r.v for r in found.collect()) == [n for n in range(50) if start <= n <= end]


def test_repeated_incoming_keys_are_refused(spark):
    base = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "k string, v double")
    update = lambda *rows: (lambda d: combine.keyed_update(base, d, {"k": d["k"]}, {"v": "v"}))(spark.createDataFrame(rows, "k string, v double"))
    assert rows_of(update(("A", 5.0), (None, 1.0), (None, 2.0))) == [("A", 5.0), ("B", 2.0)]
    with pytest.raises(Exception, match="more than one incoming row for key"):
        update(("A", 5.0), ("A", 5.0)).collect()


@pytest.mark.parametrize("ids", [[], [7], list(range(1000)), [*range(500), *range(10**12, 10**12 + 500)]])
def test_every_id_falls_into_one_range_of_equal_size(spark, ids):
    bounds = jdbc.quantile_bounds(spark.createDataFrame([(i,) for i in ids], "id bigint"), 8)
    conditions = jdbc.range_predicates("id", bounds)
    table = spark.createDataFrame([(i,) for i in [*ids, None, -5, 10**15]], "id bigint")
    counts = table.select(*[F.count_if(F.expr(c)).alias(f"c{i}") for i, c in enumerate(conditions)]).first()
    assert sum(counts) == len(ids) + 3
    assert max(counts) <= len(ids) / 8 + 4 or len(ids) < 8
    once = sum((F.coalesce(F.expr(c), F.lit(False)).cast("int") for c in conditions), F.lit(0))
    assert table.where(once != 1).isEmpty()


def test_constraints_name_the_column_that_each_key_part_refers_to():
    sql = jdbc.INFORMATION_SCHEMA_CONSTRAINTS.format(schema="s").replace("information_schema.", "")
    con = duckdb.connect()
    con.execute("""CREATE TABLE table_constraints AS SELECT * FROM (VALUES ('s', 'pk', 'places', 'PRIMARY KEY'), ('s', 'fk', 'hours', 'FOREIGN KEY'))
                   t(table_schema, constraint_name, table_name, constraint_type)""")
    con.execute("""CREATE TABLE key_column_usage AS SELECT * FROM (VALUES
                   ('s', 's', 'pk', 'places', 'name', 1, NULL), ('s', 's', 'pk', 'places', 'region', 2, NULL),
                   ('s', 's', 'fk', 'hours', 'in_region', 1, 2), ('s', 's', 'fk', 'hours', 'place', 2, 1))
                   t(table_schema, constraint_schema, constraint_name, table_name, column_name, ordinal_position, position_in_unique_constraint)""")
    con.execute("CREATE TABLE referential_constraints AS SELECT 's' AS constraint_schema, 'fk' AS constraint_name, 's' AS unique_constraint_schema, 'pk' AS unique_constraint_name")
    found = con.execute(f"SELECT table_name, column_name, foreign_table, foreign_column FROM {sql}").fetchall()
    assert sorted(found, key=str) == [("hours", "in_region", "places", "region"), ("hours", "place", "places", "name"),
                                      ("places", "name", None, None), ("places", "region", None, None)]


def test_minutes_are_counted_on_the_wall_clock(spark):
    # clocks in New York went forward between the two times
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        pair = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 01:30:00' a, TIMESTAMP_NTZ '2024-03-10 03:45:59' b")
        assert tuple(pair.select(times.minutes_between(F.col("b"), F.col("a")), times.minutes_between(F.col("a"), F.col("b"))).first()) == (135, -135)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_silver_is_read_as_the_last_run_left_it(spark, sf001, tmp_path):
    assert hourly.read_silver(spark, str(tmp_path)).isEmpty()
    first = rows_of(upkeep.place_overview(spark, sf001, str(tmp_path)))
    assert rows_of(upkeep.place_overview(spark, sf001, str(tmp_path))) == first
    assert len({r[0] for r in first}) == len(first)
