"""The chain of stages: going on after a stop, and whole runs on small tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stopped_run_goes_on_after_its_last_complete_stage(spark, tmp_path, monkeypatch):
    spark.range(10).withColumnRenamed("id", "doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    calls, broken = [], [True]

    def first(spark, docs, tables):
        calls.append("first")
        return docs.where("doc_id > 3")

    def second(spark, docs, tables):
        calls.append("second")
        fails = F.when(F.lit(broken[0]) & (F.col("doc_id") == 9), F.raise_error(F.lit("stopped"))).otherwise(F.col("doc_id") * 2)
        return docs.select(fails.cast("long").alias("doc_id"))

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", first), ("second", second)])
    work = str(tmp_path / "work")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), work)
    broken[0] = False
    for _ in range(2):
        assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path), work).collect()) == [8, 10, 12, 14, 16, 18]
    assert calls == ["first", "second", "second"]
