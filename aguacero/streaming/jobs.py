"""Resumable history ingestion and a stateful latest-row-per-place table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.operators import incremental, latest
from aguacero.plans import current, hourly
from aguacero.plans.common import cursor_log, work_folder
from aguacero.sinks import lake
from aguacero.sinks.serving import _versions
from aguacero.sources import responses
from aguacero.sources.tables import SCHEMAS, read_table, table_path


def _source(tables: str, name: str) -> str:
    # A glob: the table's file today, and any file landed beside it later.
    return table_path(tables, name) + "*"


def _run(query_builder, checkpoint: str, trigger_once: bool = True) -> None:
    writer = query_builder.option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    q.awaitTermination()


def start_cursor(spark: SparkSession, work: str, tables: str, table: str) -> incremental.Cursor:
    """The cursor the stream started from, fixed at its first start.

    It is stored beside the checkpoint, so restarts keep filtering against the
    same mark even after later batches have advanced the live cursor.
    """
    path = f"{work}/stream_start_cursor"
    if lake.is_complete(spark, path):
        return incremental.lookup(spark.read.schema(SCHEMAS["cursor_log"]).parquet(path), table)
    log = read_table(spark, tables, "cursor_log")
    cursor = incremental.lookup(log, table)
    log.where(F.col("batch_id") == cursor.batch_id).coalesce(1).write.mode("overwrite").parquet(path)
    return cursor


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


HISTORY_BRONZE_SCHEMA = ("fetch_id bigint, hour_pos int, localidad string, time timestamp_ntz, "
                         "temp_c double, pressure_mb double, precip_mm double, humidity double, "
                         "update_date date, update_hour int, stream_batch bigint")
HISTORY_BRONZE_COLUMNS = [c.split(" ")[0] for c in HISTORY_BRONZE_SCHEMA.split(", ")][:-1]


def history_ingest_stream(spark: SparkSession, tables: str, work: str | None = None,
                          source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream history responses into bronze: windowed hours past the starting cursor.

    Each micro-batch writes its rows under ``stream_batch=<id>`` inside the
    date and hour partitions (dynamic overwrite), then appends the cursor.
    Restarting from the checkpoint resumes after the last committed batch.
    Returns the bronze folder read back once the source is drained.
    """
    work = work_folder(spark, work, "history_ingest_stream")
    cursor = start_cursor(spark, work, tables, hourly.HOURLY_TABLE)
    log = cursor_log(spark, tables, work)
    bronze = f"{work}/bronze/hourly"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = (hourly.bronze_hours(spark, batch)
                .where(incremental.past("time", cursor.last_value))
                .select("fetch_id", "hour_pos", F.col("location_name").alias("localidad"), "time",
                        "temp_c", "pressure_mb", "precip_mm", "humidity", "update_date", "update_hour",
                        F.lit(batch_id).cast("bigint").alias("stream_batch")))
        # The cursor comes from the rows this batch stores, observed while they are written.
        top = lake.write_partitioned(rows, bronze, ["update_date", "update_hour", "stream_batch"],
                                     measures={"top": F.max("time")})["top"]
        if top is not None:
            live = log.current(hourly.HOURLY_TABLE).last_value
            log.commit(hourly.HOURLY_TABLE, cursor.incremental_column, max(live, top))

    reader = spark.readStream.schema(SCHEMAS["history_fetches"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source or _source(tables, hourly.HOURLY_TABLE))
    _run(stream.writeStream.foreachBatch(write_batch), f"{work}/checkpoints/history_ingest")
    if not _exists(spark, bronze):
        return spark.createDataFrame([], HISTORY_BRONZE_SCHEMA).select(*HISTORY_BRONZE_COLUMNS)
    return lake.read_zone(spark, bronze, HISTORY_BRONZE_SCHEMA).select(*HISTORY_BRONZE_COLUMNS)


LATEST_SCHEMA = current.SILVER_SCHEMA + ", fetch_id bigint"
#: One version in so many holds the latest row of every place, the others only places that changed.
WHOLE_EVERY = 16


def _stored_places(spark: SparkSession, table: str, versions: list[int]) -> DataFrame:
    """Rows of the last whole version and of the changes after it."""
    whole = versions[-1] // WHOLE_EVERY * WHOLE_EVERY
    return spark.read.schema(LATEST_SCHEMA).parquet(*[f"{table}/v{v:06d}" for v in versions if v >= whole])


def _latest_places(rows: DataFrame) -> DataFrame:
    return latest.latest_per_key(rows, ["localidad"], [F.col("local_time"), F.col("fetch_id")])


def latest_place_stream(spark: SparkSession, tables: str, work: str | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest cleaned snapshot row per place from a stream of responses.

    A streaming aggregation holds one row per place in the state store (no
    watermark: a place's latest row never expires).  Each micro-batch emits
    the places it changed, which are stored as the next version of the table
    of latest rows; now and then a version takes in all before it.  Copies of a response need no de-duplication here,
    because keeping a maximum is unaffected by repeats.
    """
    work = work_folder(spark, work, "latest_place_stream")
    table = f"{work}/latest/current"
    reader = spark.readStream.schema(SCHEMAS["current_fetches"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source or _source(tables, "current_fetches"))
    good = responses.with_body(raw).where(responses.is_good())
    rows = current.snapshot_candidates(current.flatten_snapshot(good))
    row = F.struct(*[F.col(c) for c in current.columns_of(current.SILVER_SCHEMA)])
    state = (rows.groupBy("localidad")
             .agg(F.max_by(row, F.struct("local_time", "fetch_id")).alias("r"),
                  F.max(F.struct("local_time", "fetch_id")).alias("o")))

    def merge_batch(changed: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        rows = changed.select("r.*", F.col("o.fetch_id").alias("fetch_id"))
        before = [v for v in _versions(spark, table) if v < version] if version % WHOLE_EVERY == 0 else []
        if before:
            rows = _latest_places(_stored_places(spark, table, before).unionByName(rows))
        rows.write.mode("overwrite").parquet(f"{table}/v{version:06d}")

    _run(state.writeStream.outputMode("update").foreachBatch(merge_batch),
         f"{work}/checkpoints/latest_place")
    versions = _versions(spark, table)
    if not versions:
        return spark.createDataFrame([], current.SILVER_SCHEMA)
    return _latest_places(_stored_places(spark, table, versions)).select(*current.columns_of(current.SILVER_SCHEMA))
