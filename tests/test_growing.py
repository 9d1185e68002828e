"""Tables that gain columns with the documents.  All documents are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aguacero.functions import json as J
from aguacero.plans import growing
from aguacero.sinks.growing import GrowingTable
from aguacero.sources.tables import SCHEMAS


def documents(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", J.parse_json("text").alias("v"))


@pytest.fixture
def table(spark, tmp_path):
    return GrowingTable(spark, str(tmp_path / "table"), "id long")


def test_types_of_leaves(spark):
    docs = documents(spark, '{"a": 1, "b": 1, "c": 1, "d": true, "e": null, "f": [1], "g": {"h": 1}, "i": 2, "j": {}}',
                     '{"a": 2, "b": 2.0, "c": "x", "d": false, "e": null, "g": 5, "i": null, "j": {}}', '{"a": 3, "b": 1e3, "g": {"h": "x", "k": {"l": false}}}')
    assert J.leaf_types(docs, "v") == {("a",): "bigint", ("b",): "double", ("c",): "string", ("d",): "boolean", ("f",): "string", ("g",): "bigint",
                                       ("g", "h"): "string", ("g", "k", "l"): "boolean", ("i",): "bigint"}


def test_new_fields_become_columns(spark, table):
    table.load(documents(spark, '{"x": {"name": "a"}, "n": 1}', '{"x": {"name": "b"}}'), "v", 1)
    table.load(documents(spark, '{"x": {"name": "c", "new": true}, "n": 1.5}'), "v", 2)
    rows = {(r["load"], r["id"]): (r["x.name"], r["n"], r["x.new"]) for r in table.read().collect()}
    assert rows == {(1, 0): ("a", 1.0, None), (1, 1): ("b", None, None), (2, 0): ("c", 1.5, True)}
    assert table.read().schema["n"].dataType.simpleString() == "double"


def test_repeated_loads_and_answers_add_nothing(spark, table):
    docs = documents(spark, '{"a": 1}', '{"a": 2}')
    for _ in range(2):
        table.load(docs.union(docs), "v", 1)
    assert table.read().count() == 2
    table.load(documents(spark, '{"b": 1}').limit(0), "v", 2)
    assert table.read().count() == 2


def test_names_that_differ_in_case_or_meet_the_keys(spark, table):
    table.load(documents(spark, '{"Temp": 1, "temp": 2, "id": 7}'), "v", 1)
    table.load(documents(spark, '{"TEMP": 3, "temp": 4}'), "v", 2)
    assert set(table.columns()) == {"Temp", "temp", "id", "TEMP"}
    values = lambda load: {path: table.read().where(F.col("load") == load).first()[name] for path, (name, _) in table.columns().items()}
    assert values(1) == {"Temp": 1, "temp": 2, "id": 7, "TEMP": None} and values(2) == {"Temp": None, "temp": 4, "id": None, "TEMP": 3}


def test_a_load_without_its_fields_is_not_read(spark, table, monkeypatch):
    table.load(documents(spark, '{"a": 1}'), "v", 1)
    documents(spark, '{"a": 2}').select("id").write.parquet(f"{table.path}/rows/load=2")
    assert table.read().count() == 1


def test_columns_of_answers(spark, tmp_path):
    noon = dt.datetime(2024, 6, 20, 12, tzinfo=dt.timezone.utc)
    bodies = ['{"location": {"name": "A", "lat": 1}, "current": {"temp_c": 20}}', '{"location": {"name": "B", "lat": 1.5}, "current": {"air_quality": {"co": 1}}}',
              '{"location": {"name": "C"}, "current": {"air_quality": null}}', '{"location": 3}', "broken {", None]
    rows = [(i, 1, "q", noon, 200, body, None, 5) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows + rows[:2], SCHEMAS["current_fetches"]).write.parquet(f"{tmp_path}/current_fetches.parquet")
    out = sorted(tuple(r) for r in growing.growing_snapshot_bronze(spark, str(tmp_path)).collect())
    assert out == [("current.air_quality.co", "bigint", 2, 1), ("current.temp_c", "bigint", 1, 1), ("location.lat", "double", 1, 2), ("location.name", "string", 1, 3)]
