"""Hourly history jobs: unnest day documents, apply the window and the cursor,
land bronze by date and hour, clean to silver and serve.

Each history response holds a whole local day of hourly entries.  A run keeps
only the entries inside its extraction window (request time at UTC-3, minus
5 minutes, 1 hour wide) and, of those, only the ones past the table's
high-water mark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aguacero.functions import times
from aguacero.operators import clean, combine, incremental, latest, nested
from aguacero.operators.ordinal import ordinal_full_outer_join as _ofoj
from aguacero.plans.common import Batch, active_keys, cursor_log, store_batch, stored_and_committed, work_folder as _work
from aguacero.sinks import lake
from aguacero.sinks.serving import ServingTable
from aguacero.sources import responses
from aguacero.sources.tables import SCHEMAS, read_history, read_table

HOURLY_TABLE = "history_fetches"

BRONZE_COLUMNS = [
    "fetch_id", "hour_pos", "requested_at", "location_name", "location_region",
    "location_country", "location_lat", "location_lon", "location_localtime", "time",
    "time_epoch", "temp_c", "is_day", "condition_text", "condition_code", "wind_kph",
    "pressure_mb", "precip_mm", "humidity", "cloud", "feelslike_c", "chance_of_rain",
    "update_date", "update_hour"]

BRONZE_SCHEMA = (
    "fetch_id bigint, hour_pos int, requested_at timestamp, location_name string, "
    "location_region string, location_country string, location_lat double, location_lon double, "
    "location_localtime string, time timestamp_ntz, time_epoch bigint, temp_c double, is_day int, "
    "condition_text string, condition_code int, wind_kph double, pressure_mb double, "
    "precip_mm double, humidity double, cloud int, feelslike_c double, chance_of_rain int, "
    "update_date date, update_hour int")

SILVER_SCHEMA = ("localidad string, fecha date, hora tinyint, temp_c double, presion_mb double, "
                 "precip_mm double, humedad double")
SILVER_COLUMNS = [c.split(" ")[0] for c in SILVER_SCHEMA.split(", ")]

SERVED_COLUMNS = ["id", "localidad", "fecha", "hora", "temp_c", "presion_mb", "precip_mm", "humedad"]

# Constant the project writes for a missing hourly measure.
MEASURE_FILL = -1.0
MEASURE_RENAMES = {"temp_c": "temp_c", "presion_mb": "pressure_mb", "precip_mm": "precip_mm",
                   "humedad": "humidity"}


# -- unnesting ---------------------------------------------------------------

def answered(spark: SparkSession, tables: str, fields: Sequence[str] | None = None) -> DataFrame:
    """History responses that carry a document, read whole or with only the given fields of its hours."""
    history = read_table(spark, tables, HOURLY_TABLE) if fields is None else read_history(spark, tables, fields)
    return history.where(F.col("doc").isNotNull())


def with_window(spark: SparkSession, df: DataFrame) -> DataFrame:
    start = times.window_start(spark, "requested_at")
    return df.withColumn("window_start", start).withColumn(
        "window_end", times.window_end(F.col("window_start")))


def _hour_rows(df: DataFrame) -> DataFrame:
    return df.select("fetch_id", "hour_pos", "requested_at", "localidad", "time",
                     *nested.hour_columns())


def _explode(spark: SparkSession, tables: str, windowed: bool, parent: list[str | Column],
             fields: Sequence[str] | None = None) -> DataFrame:
    docs = answered(spark, tables, fields)
    if windowed:
        docs = with_window(spark, docs)
        keep = nested.in_window(F.col("window_start"), F.col("window_end"))
        return nested.explode_hours(docs, parent, keep)
    return nested.explode_hours(docs, parent)


def _parent() -> list:
    return ["fetch_id", "run_id", "requested_at", F.col("doc.location.name").alias("localidad")]


#: Fields of an hour entry that the unnested rows show.
SHOWN_FIELDS = (*nested.HOUR_VALUE_COLUMNS, "condition")


def all_hours(spark: SparkSession, tables: str, fields: Sequence[str] = SHOWN_FIELDS) -> DataFrame:
    """Every first-day hour entry, with its parent fetch, place and parsed time."""
    return _explode(spark, tables, False, _parent(), fields)


def windowed_hours(spark: SparkSession, tables: str, fields: Sequence[str] = SHOWN_FIELDS) -> DataFrame:
    """First-day hour entries inside their fetch's extraction window."""
    return _explode(spark, tables, True, _parent(), fields)


def unnest_all_hours(spark: SparkSession, tables: str) -> DataFrame:
    """One row per first-day hour entry of each history document."""
    return _hour_rows(all_hours(spark, tables))


def unnest_hours_in_window(spark: SparkSession, tables: str) -> DataFrame:
    """One row per hour entry inside its fetch's extraction window, with date and hour."""
    return nested.with_date_hour(_hour_rows(windowed_hours(spark, tables)))


def extraction_window_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Each fetch's extraction window and the dates it touches."""
    w = with_window(spark, read_table(spark, tables, HOURLY_TABLE))
    return w.select("fetch_id", "window_start", "window_end",
                    times.date_part("window_start").alias("start_date"),
                    times.date_part("window_end").alias("end_date"))


def first_day_hour_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of days, first day's date, its hour count and distinct hour times."""
    days = F.col("doc.forecast.forecastday")
    first = F.get(days, 0)
    hours = first["hour"]
    has_first = first.isNotNull()
    times_ = F.filter(F.transform(hours, lambda h: h["time"]), lambda t: t.isNotNull())
    return answered(spark, tables, ()).select(
        "fetch_id",
        F.coalesce(F.size(days), F.lit(0)).cast("int").alias("days"),
        times.parse_date(first["date"]).alias("first_date"),
        F.when(has_first, F.coalesce(F.size(hours), F.lit(0))).cast("int").alias("hours"),
        F.when(has_first, F.coalesce(F.size(F.array_distinct(times_)), F.lit(0)))
         .cast("int").alias("distinct_hours"))


def project_rename_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """The seven hourly columns under the project's names, date as text."""
    return clean.project(unnest_hours_in_window(spark, tables), {
        "localidad": "localidad", "fecha": times.format_date("time"),
        "hora": times.hour_part("time"), "temp_c": "temp_c", "presion_mb": "pressure_mb",
        "precip_mm": "precip_mm", "humedad": "humidity"})


def impute_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Projected hourly rows with the project's constants in place of nulls."""
    return clean.impute(project_rename_hourly(spark, tables), {
        "fecha": times.MISSING_DATE.isoformat(), "hora": 0, "temp_c": MEASURE_FILL,
        "presion_mb": MEASURE_FILL, "precip_mm": MEASURE_FILL, "humedad": MEASURE_FILL})


def hour_range_filter(spark: SparkSession, tables: str,
                      start: dt.datetime = dt.datetime(2024, 6, 22, 13, 57),
                      end: dt.datetime = dt.datetime(2024, 6, 22, 14, 57)) -> DataFrame:
    """Hour entries whose time lies in ``[start, end]``."""
    return unnest_all_hours(spark, tables).where(F.col("time").between(times.literal(start), times.literal(end)))


def history_request_keys(spark: SparkSession, tables: str,
                         as_of: dt.datetime = dt.datetime(2024, 6, 23, 2, 10)) -> DataFrame:
    """Every active request key for every local date the run's window touches.

    ``as_of`` is the run's UTC wall-clock start.  The dates come from the
    window, so a window that crosses midnight requests both days.
    """
    start, end = times.window_bounds_for(as_of)
    dates = F.sequence(F.lit(start.date()), F.lit(end.date()))
    return active_keys(spark, tables).select("q", F.explode(dates).alias("dt"))


def history_failure_quarantine(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Failed or empty day-history responses with key, status and reason."""
    work = _work(spark, work, "history_failure_quarantine")
    bad = (read_table(spark, tables, HOURLY_TABLE)
           .withColumn("reason", responses.history_failure()).where(F.col("reason").isNotNull())
           .select("fetch_id", "q", "dt", "requested_at", "status", "error", "reason"))
    path = f"{work}/quarantine/history_fetches"
    lake.write_quarantine(bad, path)
    return lake.read_zone(spark, path, "fetch_id bigint, q string, dt date, requested_at timestamp, "
                                       "status int, error string, reason string")


# -- cursor, bronze, silver, serving -----------------------------------------

def _bronze_rows(windowed: DataFrame) -> DataFrame:
    rows = windowed.select(
        "fetch_id", "hour_pos", "requested_at",
        F.col("loc.name").alias("location_name"), F.col("loc.region").alias("location_region"),
        F.col("loc.country").alias("location_country"), F.col("loc.lat").alias("location_lat"),
        F.col("loc.lon").alias("location_lon"), F.col("loc.localtime").alias("location_localtime"),
        "time", *nested.all_hour_columns())
    return nested.with_date_hour(rows)


def bronze_hours(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Windowed first-day hours of ``fetches`` (history rows) as bronze columns."""
    docs = with_window(spark, fetches.where(F.col("doc").isNotNull()))
    keep = nested.in_window(F.col("window_start"), F.col("window_end"))
    windowed = nested.explode_hours(docs, ["fetch_id", "requested_at", F.col("doc.location").alias("loc")],
                                    keep)
    return _bronze_rows(windowed)


def land_hourly(spark: SparkSession, tables: str, work: str, until: dt.datetime | None = None) -> Batch:
    """Windowed hours past the cursor, stored in bronze by date and hour; the cursor is still to be committed."""
    log = cursor_log(spark, tables, work)
    cursor = log.current(HOURLY_TABLE)
    fetches = read_table(spark, tables, HOURLY_TABLE)
    if until:
        fetches = fetches.where(F.col("requested_at") < F.lit(until))
    delta = bronze_hours(spark, fetches).where(incremental.past("time", cursor.last_value))
    return store_batch(spark, log, cursor, delta, f"{work}/bronze/hourly", "time",
                       BRONZE_SCHEMA,
                       ["update_date", "update_hour"])


def history_to_bronze(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Windowed hours past the stored cursor, landed in bronze by date and hour."""
    batch = land_hourly(spark, tables, _work(spark, work, "history_to_bronze"))
    return stored_and_committed(batch).select(*BRONZE_COLUMNS)


def clean_hourly(bronze: DataFrame) -> DataFrame:
    """Bronze hours to one imputed, latest hour per exact place name."""
    rows = bronze.select(F.col("location_name").alias("localidad"), "time", "requested_at",
                         "fetch_id", "hour_pos",
                         *[F.col(src).alias(dst) for dst, src in MEASURE_RENAMES.items()])
    rows = clean.impute(clean.drop_null_keys(rows, ["localidad"]),
                        {c: MEASURE_FILL for c in MEASURE_RENAMES})
    kept = latest.latest_per_key(rows, ["localidad"], [F.col(c) for c in
                                 ("time", "requested_at", "fetch_id", "hour_pos")])
    return kept.select("localidad", times.date_part("time").alias("fecha"),
                       F.hour("time").cast("tinyint").alias("hora"), *MEASURE_RENAMES)


def publish_silver(spark: SparkSession, batch: Batch, work: str) -> DataFrame:
    """The latest hour per place over all runs, stored by date and hour as a version of its own.

    Only the version of the run before and this run's rows are read, so the cost does not
    grow with the history.  A repeated run replaces its own version.
    """
    path, names = f"{work}/silver/hourly", SILVER_COLUMNS
    rows = clean_hourly(batch.rows)
    before = [b for b in lake.batches(spark, path) if b < batch.id]
    if before:
        known = lake.read_zone(spark, f"{path}/batch_id={before[-1]}", SILVER_SCHEMA).select(*names)
        both = rows.withColumn("newer", F.lit(1)).unionByName(known.withColumn("newer", F.lit(0)))
        rows = latest.latest_per_key(both, ["localidad"], [F.col(c) for c in ("fecha", "hora", "newer")])
    lake.write_partitioned(rows.select(*names), f"{path}/batch_id={batch.id}", ["fecha", "hora"], whole=True)
    return lake.read_zone(spark, f"{path}/batch_id={batch.id}", SILVER_SCHEMA).select(*names)


def read_silver(spark: SparkSession, work: str) -> DataFrame:
    """Hourly silver as the latest run in ``work`` left it, one row per place."""
    path = f"{work}/silver/hourly"
    versions = lake.batches(spark, path)
    if not versions:
        return spark.createDataFrame([], SILVER_SCHEMA)
    return lake.read_zone(spark, f"{path}/batch_id={versions[-1]}", SILVER_SCHEMA).select(*SILVER_COLUMNS)


def hourly_bronze_to_silver(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Clean hourly bronze to one latest hour per place; publish silver by date and hour."""
    work = _work(spark, work, "hourly_bronze_to_silver")
    batch = land_hourly(spark, tables, work)
    silver = publish_silver(spark, batch, work)
    batch.commit()
    return silver


def serving_hourly(spark: SparkSession, tables: str, work: str) -> ServingTable:
    """The hourly serving table of this run, created from the exported one if absent."""
    table = ServingTable(spark, f"{work}/serving/served_hourly", SCHEMAS["served_hourly"])
    table.create_if_absent(read_table(spark, tables, "served_hourly"))
    return table


def served_rows(silver: DataFrame) -> DataFrame:
    """Silver hours shaped as serving rows (date at midnight, hour as INT), id unset."""
    return silver.select(F.lit(None).cast("bigint").alias("id"), "localidad",
                         times.midnight("fecha").alias("fecha"), F.col("hora").cast("int").alias("hora"),
                         "temp_c", "presion_mb", "precip_mm", "humedad")


def _id_order() -> list:
    return [F.col("localidad").asc_nulls_first(), F.col("fecha").asc(), F.col("hora").asc()]


def _serve_hourly(spark: SparkSession, tables: str, work: str, new_only: bool = False,
                  until: dt.datetime | None = None) -> tuple[ServingTable, DataFrame]:
    """One run: bronze, silver, an append of the run's own latest hours, and then the cursor.

    With ``until``, it sees only responses requested before that time.

    Every step before the commit writes under the batch's name, so a run repeated after a
    stop replaces what the stopped one wrote and serves no row twice.
    """
    batch = land_hourly(spark, tables, work, until)
    publish_silver(spark, batch, work)
    table, name = serving_hourly(spark, tables, work), f"after_{batch.id}"
    rows = served_rows(clean_hourly(batch.rows))
    if new_only:
        rows = combine.new_keys_only(rows, table.read(without=name), NATURAL_KEY)
    appended = table.append(rows, _id_order(), name)
    batch.commit()
    return table, appended


def hourly_history_run(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """One hourly run: bronze past the cursor, silver, and an append to serving.

    Returns the appended serving rows, read back with their new ids.
    """
    return _serve_hourly(spark, tables, _work(spark, work, "hourly_history_run"))[1]


def consecutive_history_runs(spark: SparkSession, tables: str, work: str | None = None,
                             first_until: dt.datetime = dt.datetime(2024, 6, 23, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Two hourly runs on one work folder, the second going on from the first one's cursor and tables.

    The first run sees the responses requested before ``first_until``, the second all.
    Returns the rows that each appended to the serving table.
    """
    work = _work(spark, work, "consecutive_history_runs")
    first, second = (_serve_hourly(spark, tables, work, until=until)[1].select(F.lit(run).alias("run"), "*")
                     for run, until in ((1, first_until), (2, None)))
    return first.unionByName(second)


def serve_hourly_append(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Append silver hours to the serving table with new ids; return the whole table."""
    return _serve_hourly(spark, tables, _work(spark, work, "serve_hourly_append"))[0].read()


NATURAL_KEY = ["localidad", "fecha", "hora"]


def serve_hourly_append_new_only(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Append only silver hours whose natural key is not served; return those rows."""
    return _serve_hourly(spark, tables, _work(spark, work, "serve_hourly_append_new_only"), new_only=True)[1]


def hourly_partition_rewrite(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Write windowed hours by date and hour, rewrite with the even fetches only,
    and read back: touched partitions hold the second write, others the first."""
    work = _work(spark, work, "hourly_partition_rewrite")
    rows = unnest_hours_in_window(spark, tables).select(
        "fetch_id", "hour_pos", "localidad", "time", "temp_c", "update_date", "update_hour")
    path = f"{work}/bronze/hourly"
    lake.write_partitioned(rows, path, ["update_date", "update_hour"])
    lake.write_partitioned(rows.where(F.col("fetch_id") % 2 == 0), path, ["update_date", "update_hour"])
    schema = ("fetch_id bigint, hour_pos int, localidad string, time timestamp_ntz, temp_c double, "
              "update_date date, update_hour int")
    return lake.read_zone(spark, path, schema).select(*[c.split(" ")[0] for c in schema.split(", ")])


# -- revisions, corrections, reconciliation -----------------------------------

REVISION_SCHEMA = ("localidad string, fecha date, hora int, temp_c double, presion_mb double, precip_mm double, "
                   "humedad double, revisions bigint")


def latest_revisions(spark: SparkSession, tables: str, **also: Column) -> DataFrame:
    """The most recent fetched value of each (place, date, hour), with its revision count.

    ``also`` adds columns computed from the chosen hour entry ``h`` and its fetch.
    """
    fields = (*MEASURE_RENAMES.values(), *(["time_epoch"] if also else []))
    hours = all_hours(spark, tables, fields).where(F.col("localidad").isNotNull() & F.col("time").isNotNull())
    rows = hours.select("localidad", times.date_part("time").alias("fecha"),
                        times.hour_part("time").alias("hora"), "requested_at", "fetch_id",
                        "hour_pos", *[F.col(f"h.{src}").alias(dst) for dst, src in MEASURE_RENAMES.items()],
                        *[value.alias(name) for name, value in also.items()])
    kept = latest.latest_per_key(rows, NATURAL_KEY, [F.col("requested_at"), F.col("fetch_id"),
                                                     F.col("hour_pos")], count_as="revisions")
    return kept.select(*NATURAL_KEY, *MEASURE_RENAMES, *also, "revisions")


def hourly_latest_revision(spark: SparkSession, tables: str) -> DataFrame:
    """One row per place and hour from its latest revision, with the revision count."""
    return latest_revisions(spark, tables)


def _match_delta(delta: DataFrame) -> dict[str, Column]:
    return {"localidad": delta["localidad"], "fecha": times.midnight(delta["fecha"]),
            "hora": delta["hora"]}


def keyed_update_served(spark: SparkSession, tables: str) -> DataFrame:
    """Served rows corrected from the latest revision where it has a value; no row added."""
    served = read_table(spark, tables, "served_hourly")
    delta = latest_revisions(spark, tables)
    return combine.keyed_update(served, delta, _match_delta(delta),
                                {c: c for c in MEASURE_RENAMES})


def served_hourly_merge(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Upsert the latest revisions into the serving table; return the merged table."""
    work = _work(spark, work, "served_hourly_merge")
    table = serving_hourly(spark, tables, work)
    served = table.read(batches=True)
    # Both the updates and the inserts need the revisions; they are worked out once.
    incoming = f"{work}/incoming/hourly"
    lake.write_partitioned(latest_revisions(spark, tables), incoming, whole=True)
    delta = lake.read_zone(spark, incoming, REVISION_SCHEMA)
    updated = combine.keyed_update(served, delta, _match_delta(delta), {c: c for c in MEASURE_RENAMES})
    keyed = served.where(F.col("localidad").isNotNull() & F.col("fecha").isNotNull()
                         & F.col("hora").isNotNull())
    inserts = delta.join(keyed, (delta["localidad"] == keyed["localidad"])
                         & (times.midnight(delta["fecha"]) == keyed["fecha"])
                         & (delta["hora"] == keyed["hora"]), "left_anti")
    inserted = table.with_new_ids(served_rows(inserts), _id_order())
    table.replace(updated.unionByName(inserted, allowMissingColumns=True))
    return table.read()


def served_vs_source_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each place-hour as same, differs, missing (source only) or extra (served only)."""
    from aguacero.plans.served import dedupe_served
    served = dedupe_served(read_table(spark, tables, "served_hourly"))
    served = served.where(F.col("localidad").isNotNull() & F.col("fecha").isNotNull()
                          & F.col("hora").isNotNull()
                          & (times.date_part("fecha") != F.lit(times.MISSING_DATE)))
    s = served.select(F.col("localidad").alias("s_loc"), times.date_part("fecha").alias("s_fecha"),
                      F.col("hora").alias("s_hora"), *[F.col(c).alias(f"s_{c}") for c in MEASURE_RENAMES])
    src = clean.impute(latest_revisions(spark, tables), {c: MEASURE_FILL for c in MEASURE_RENAMES})
    j = src.join(s, (src["localidad"] == s["s_loc"]) & (src["fecha"] == s["s_fecha"])
                 & (src["hora"] == s["s_hora"]), "full_outer")
    same = F.lit(True)
    for c in MEASURE_RENAMES:
        same = same & F.col(c).eqNullSafe(F.col(f"s_{c}"))
    status = (F.when(F.col("s_loc").isNull(), "missing").when(F.col("localidad").isNull(), "extra")
               .when(same, "same").otherwise("differs"))
    return j.select(F.coalesce("localidad", "s_loc").alias("localidad"),
                    F.coalesce("fecha", "s_fecha").alias("fecha"),
                    F.coalesce("hora", "s_hora").alias("hora"), status.alias("status"))


def missing_hours_report(spark: SparkSession, tables: str) -> DataFrame:
    """For each place and day seen, the hours 0-23 no document delivered.

    Hours are folded into a 24-bit mask per (place, day) with ``bit_or``, a
    fixed-size partial aggregate, so a busy place costs the same as any other.
    """
    hours = all_hours(spark, tables, ()).where(F.col("localidad").isNotNull() & F.col("time").isNotNull())
    masks = hours.groupBy("localidad", times.date_part("time").alias("fecha")).agg(
        F.bit_or(F.expr("shiftleft(1, hour(time))")).alias("mask"))
    missing = F.expr("filter(sequence(0, 23), h -> ((mask >> h) & 1) = 0)")
    return (masks.select("localidad", "fecha", F.bit_count("mask").cast("int").alias("present"),
                         missing.alias("missing"))
            .where(F.size("missing") > 0))


# -- runs ----------------------------------------------------------------------

def run_delta_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per run: fetches, answered documents, windowed hours and hours past the cursor.

    Window and cursor predicates are counted on the arrays themselves with
    ``size(filter(...))``; no hour row is materialized.
    """
    cursor = incremental.lookup(read_table(spark, tables, "cursor_log"), HOURLY_TABLE)
    fetches = with_window(spark, read_history(spark, tables, ()))
    entries = F.filter(nested.indexed_hours(), nested.in_window(F.col("window_start"), F.col("window_end")))
    past = F.filter(entries, lambda e: e["time"] > times.literal(cursor.last_value))
    per_fetch = fetches.select(
        "run_id", F.col("doc").isNotNull().alias("has_doc"),
        F.coalesce(F.size(entries), F.lit(0)).alias("w"), F.coalesce(F.size(past), F.lit(0)).alias("p"))
    return (per_fetch.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if("has_doc").alias("answered"),
        F.sum("w").cast("bigint").alias("windowed"), F.sum("p").cast("bigint").alias("past_cursor"))
        .withColumn("empty", F.col("past_cursor") == 0))


def run_cursors(spark: SparkSession, tables: str, start: dt.datetime) -> DataFrame:
    """Per run: its start, the cursor before it and the cursor after it.

    Runs are taken by earliest request, ties by id.  Since a run's delta is
    its hours past the running cursor, the cursor after a run is the larger
    of the cursor before and the run's latest hour, so the cursor before a
    run is a running maximum over earlier runs - one row per run, a table
    far smaller than the hours themselves.  The latest hour of a fetch is
    taken from its array, without a row per hour.
    """
    fetches = with_window(spark, read_history(spark, tables, ()))
    entries = F.filter(nested.indexed_hours(), nested.in_window(F.col("window_start"), F.col("window_end")))
    runs = fetches.select("run_id", "requested_at", F.array_max(F.transform(entries, lambda e: e["time"])).alias("top")) \
        .groupBy("run_id").agg(F.min("requested_at").alias("run_start"), F.max("top").alias("run_top"))
    order = Window.orderBy("run_start", "run_id")
    before = F.max("run_top").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (runs.withColumn("cursor_before", F.greatest(times.literal(start), before))
            .withColumn("cursor_after", F.greatest("cursor_before", "run_top"))
            .select("run_id", "run_start", "cursor_before", "cursor_after"))


def _replay(spark: SparkSession, tables: str, work: str, cursor: incremental.Cursor) -> tuple[DataFrame, DataFrame]:
    """Windowed hours with the cursor before their run, and the stored cursors of all runs from ``cursor`` on."""
    path = f"{work}/run_cursors/after_{cursor.batch_id}"
    lake.write_partitioned(run_cursors(spark, tables, cursor.last_value), path, whole=True)
    runs = lake.read_zone(spark, path, "run_id bigint, run_start timestamp, cursor_before timestamp_ntz, "
                                       "cursor_after timestamp_ntz")
    hours = windowed_hours(spark, tables, ()).select("run_id", "fetch_id", "hour_pos", "localidad", "time")
    return hours.join(runs.select("run_id", "cursor_before"), "run_id"), runs


def successive_runs_replay(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Every run's delta under the cursor earlier runs left; one cursor entry per non-empty run.

    All entries are committed together.  Repeated on the same work folder, the replay goes on
    from them: runs that brought nothing newer have no delta, and nothing is appended.
    """
    work = _work(spark, work, "successive_runs_replay")
    log = cursor_log(spark, tables, work)
    rated, runs = _replay(spark, tables, work, log.current(HOURLY_TABLE))
    moved = runs.where(F.col("cursor_after") > F.col("cursor_before"))
    log.commit_all(moved.select(F.lit(HOURLY_TABLE).alias("table_name"), F.lit("time").alias("incremental_column"),
                                F.col("cursor_after").alias("last_value"), "run_start", "run_id"), ["run_start", "run_id"])
    return (rated.where(F.col("time") > F.col("cursor_before"))
            .select("run_id", "fetch_id", "hour_pos", "localidad", "time", "cursor_before"))


def late_rows_report(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Windowed hours each run leaves out of its delta, with the reason; kept in a side table."""
    work = _work(spark, work, "late_rows_report")
    rated, _ = _replay(spark, tables, work, incremental.lookup(read_table(spark, tables, "cursor_log"), HOURLY_TABLE))
    late = (rated.where(F.col("time").isNull() | (F.col("time") <= F.col("cursor_before")))
            .select("run_id", "fetch_id", "hour_pos", "localidad", "time", "cursor_before",
                    F.when(F.col("time").isNull(), "null_time").otherwise("not_after_cursor")
                    .alias("reason")))
    path = f"{work}/rejected/history_fetches"
    lake.write_quarantine(late, path)
    return lake.read_zone(spark, path, "run_id bigint, fetch_id bigint, hour_pos int, localidad string, "
                                       "time timestamp_ntz, cursor_before timestamp_ntz, reason string")


def ordinal_full_outer_join(spark: SparkSession, tables: str) -> DataFrame:
    """Windowed hours and answered fetches paired by position under explicit orders."""
    left = unnest_hours_in_window(spark, tables).select(
        "requested_at", "fetch_id", "hour_pos", F.col("fetch_id").alias("hour_fetch_id"),
        F.col("time").alias("hour_time"))
    right = answered(spark, tables, ()).select(
        F.col("requested_at").alias("r_requested_at"), F.col("fetch_id").alias("parent_fetch_id"),
        F.col("doc.location.name").alias("parent_name"))
    joined = _ofoj(left, [F.col("requested_at"), F.col("fetch_id"), F.col("hour_pos")],
                   right, [F.col("r_requested_at"), F.col("parent_fetch_id")])
    return joined.select("ordinal", "hour_fetch_id", "hour_time", "parent_fetch_id", "parent_name")
