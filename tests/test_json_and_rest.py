"""Document parsing, field inventory and the keyed REST source."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from aguacero.functions import json as J
from aguacero.sources import responses


def test_flatten_union_of_documents(spark):
    df = spark.createDataFrame([('{"a":{"b":1},"h":[1,2]}',), ('{"a":{"c":2}}',)], "body string")
    schema = T.StructType.fromDDL("a struct<b: bigint, c: bigint>, h array<bigint>")
    flat = df.select(J.extract(J.parse_json("body"), schema).alias("d")).select(
        *J.flatten_columns(schema, root="d", sep="."))
    assert flat.columns == ["a.b", "a.c", "h"]
    assert [tuple(r) for r in flat.collect()] == [(1, None, [1, 2]), (None, 2, None)]


def test_field_inventory_counts_present_and_null(spark):
    df = spark.createDataFrame([('{"a":{"b":1,"c":null},"x":null}',), ('{"a":{"b":2},"x":"s","arr":[1]}',),
                                ('{"a":5}',)], "body string").select(J.parse_json("body").alias("v"))
    got = {r.path: (r.present, r.nulls) for r in J.field_inventory(df, "v").collect()}
    assert got == {"a": (1, 0), "a.b": (2, 0), "a.c": (0, 1), "x": (1, 1), "arr": (1, 0)}


def test_field_inventory_counts_copies_once_without_shuffling_documents(spark):
    df = spark.createDataFrame([(1, '{"a":1}'), (1, '{"a":1}'), (2, '{"a":1}'), (3, '{"a":null}')],
                               "id long, body string").select("id", J.parse_json("body").alias("v"))
    counts = J.field_inventory(df, "v", once="id")
    assert [tuple(r) for r in counts.collect()] == [("a", 2, 1)]
    grouped = [line for line in counts._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [id" in line]
    assert grouped and not any(" v#" in line or "body#" in line for line in grouped)


def test_outcomes_of_responses(spark):
    # Responses made up for this test.
    rows = [(1, 200, '{"location":{"name":"A"}}'), (2, 200, '{"location":"x"}'), (3, 200, "<html>"),
            (4, 503, "<html>"), (5, None, None), (6, 200, '{"location":{"name":"B"'), (7, 200, "[1]"),
            (1, 200, '{"location":{"name":"A"}}')]
    df = spark.createDataFrame(rows, "fetch_id long, status int, body string").withColumns(
        {"q": F.lit("k"), "requested_at": F.current_timestamp(), "error": F.lit(None).cast("string")})
    got = {r.fetch_id: r.outcome for r in responses.fetch_outcomes(df).collect()}
    assert got == {1: "ok", 2: "bad_body", 3: "bad_body", 4: "http_error", 5: "no_answer",
                   6: "bad_body", 7: "bad_body"}
