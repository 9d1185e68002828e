"""From raw documents to a sharded, mixed training corpus, stage by stage.

Each stage reads what the one before has written.  A stopped run that had a ``work`` folder goes
on there after its last complete stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.llm import decontamination, language, mixing, near_duplicates, sharding
from aguacero.llm.storage import corpus_table
from aguacero.session import new_run_folder
from aguacero.sinks.lake import numbered


def in_known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents written in one of the languages that ``lang`` names; other languages, letter junk and texts without letters go."""
    model, *by_part = language.fit_parts(docs)
    least = language.least_score(docs, by_part)
    scored = language.predict(docs.withColumn("_row", F.struct("*")).select("_row", "text"), model)
    return scored.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= least)).select("_row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group of copies and near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return decontamination.decontaminate(docs, corpus_table(spark, tables, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or left out so that each source gets its share of the mix, in random order."""
    return mixing.mix_sources(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with the shard they belong to; shards have near-equal bytes."""
    return sharding.shard_records(docs)


STAGES = [
    ("language", in_known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next starts.

    Give a ``work`` folder of its own to every set of tables: stages that are complete there are
    not run again.  What a stopped stage left is ignored, and the stage writes to a new folder.
    """
    work = work or new_run_folder(spark, "pipeline")
    docs = corpus_table(spark, tables, "documents")
    for name, stage in STAGES:
        attempts = numbered(spark, f"{work}/{name}", "attempt")
        attempt = attempts[0] if attempts else uuid4().int
        folder = f"{work}/{name}/attempt={attempt}"
        if not attempts:
            stage(spark, docs, tables).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
