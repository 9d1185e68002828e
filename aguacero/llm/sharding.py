"""Sharding over fixed virtual slots.

Each record hashes to one of a few thousand slots, for good.  A small table maps
slots to shards; it is planned from the bytes in each slot, stored with a version,
and edited (not rebuilt) when shards are added or have drifted apart.  Only the
records of moved slots then change their shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aguacero.session import new_run_folder
from aguacero.llm.storage import corpus_table, stored

SLOTS = 4096
SHARDS = 16
MAP_SCHEMA = "virtual_slot int, shard int, slot_bytes long, slot_rows long"


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text (none if null) plus one for the record's end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def virtual_slot(keys: Sequence[Column], slots: int = SLOTS) -> Column:
    """The record's slot; equal keys, nulls included, always share one."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def plan_map(slot_bytes: Sequence[int], shards: int, current: Sequence[int] | None = None,
             tolerance: float = 0.01) -> list[int]:
    """Shard of each slot, with near-equal bytes per shard.

    Without ``current``, slots are dealt largest first to the lightest shard.
    With it, slots keep their shard unless the shard no longer exists or is over
    the mean by more than ``tolerance``; then as few slots as needed move.
    """
    load = [0] * shards
    plan = [-1] * len(slot_bytes)
    if current:
        for slot, shard in enumerate(current):
            if shard < shards:
                plan[slot] = shard
                load[shard] += slot_bytes[slot]
    lightest = [(load[shard], 0, shard) for shard in range(shards)]
    heapq.heapify(lightest)
    for slot in sorted((s for s in range(len(plan)) if plan[s] < 0), key=lambda s: (-slot_bytes[s], s)):
        size, count, shard = heapq.heappop(lightest)
        plan[slot] = shard
        load[shard] += slot_bytes[slot]
        heapq.heappush(lightest, (size + slot_bytes[slot], count + 1, shard))
    most = sum(load) / shards * (1 + tolerance)
    for _ in range(len(plan) if current else 0):
        heavy, light = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[heavy] - load[light]
        movable = [s for s in range(len(plan)) if plan[s] == heavy and 0 < slot_bytes[s] < gap]
        if load[heavy] <= most or not movable:
            break
        slot = min(movable, key=lambda s: abs(slot_bytes[s] - gap / 2))
        plan[slot] = light
        load[heavy] -= slot_bytes[slot]
        load[light] += slot_bytes[slot]
    return plan


def store_map(slotted: DataFrame, folder: str, version: int, shards: int = SHARDS,
              slots: int = SLOTS) -> DataFrame:
    """Plan and store map ``version`` from rows ``(virtual_slot, bytes)``.

    Version 0 is new; a later one edits the map of the version before it.  At most
    ``slots`` rows reach Spark's driver, whatever the size of the corpus.
    """
    spark = slotted.sparkSession
    sizes = {r.virtual_slot: r for r in slotted.groupBy("virtual_slot").agg(
        F.sum("bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n_rows")).collect()}
    slot_bytes = [sizes[s].n_bytes if s in sizes else 0 for s in range(slots)]
    current = None
    if version:
        before = {r.virtual_slot: r.shard for r in read_map(spark, folder, version - 1).collect()}
        current = [before[s] for s in range(slots)]
    plan = plan_map(slot_bytes, shards, current)
    rows = [(s, plan[s], slot_bytes[s], sizes[s].n_rows if s in sizes else 0) for s in range(slots)]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{folder}/version={version}")
    return read_map(spark, folder, version)


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={version}")


def shard_records(docs: DataFrame, keys: Sequence[str] = ("doc_id", "text"), text: str = "text",
                  shards: int = SHARDS, slots: int = SLOTS, map_folder: str | None = None) -> DataFrame:
    """``docs`` with ``virtual_slot`` and ``shard``; columns of those names are replaced.

    Null keys and texts are values like any other, repeated rows stay together, and an
    empty table gives an empty result.  The map is version 0 in ``map_folder``.
    """
    slot = virtual_slot([F.col(k) for k in keys], slots)
    folder = map_folder or new_run_folder(docs.sparkSession, "slot_map")
    placed = store_map(docs.select(slot.alias("virtual_slot"), record_bytes(F.col(text)).alias("bytes")),
                       folder, 0, shards, slots)
    rows = docs.select(F.struct("*").alias("row"), slot.alias("virtual_slot"))
    out = rows.join(F.broadcast(placed.select("virtual_slot", "shard")), "virtual_slot")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("virtual_slot", "shard")]
    return out.select(*kept, "virtual_slot", "shard")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Put every document into one of 16 shards of near-equal bytes, with its place there.

    ``slot`` numbers the records of a shard from 0 without gaps: the records of the
    shard's earlier virtual slots, then the position inside the own one.
    """
    docs = corpus_table(spark, tables, "documents")
    records = stored(docs.select(
        "doc_id", record_bytes(F.col("text")).alias("bytes"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        virtual_slot([F.col("doc_id"), F.col("text")]).alias("virtual_slot")), "sharded_records")
    placed = store_map(records, new_run_folder(spark, "slot_map"), 0)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.select("virtual_slot", "shard",
                            F.coalesce(F.sum("slot_rows").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return (records.withColumn("inside", inside).join(F.broadcast(offsets), "virtual_slot")
            .select("doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("offset") + F.col("inside") - 1).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"))
