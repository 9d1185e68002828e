"""Tables with a folder for each of very many places."""

from pyspark.sql import functions as F

from aguacero.plans import current
from aguacero.sinks import lake
from aguacero.sources.tables import SCHEMAS


def files(spark, path):
    name = F.element_at(F.split(F.input_file_name(), "/"), -1)
    return spark.read.parquet(path).select("place", name.alias("file")).distinct().groupBy("place").count()


def tasks(spark, path):
    return spark.read.parquet(path).select(F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1)).distinct().count()


def test_folders_of_few_bytes_are_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(200).select("id", F.concat(F.lit("p"), "id").alias("place"))
    for single in (True, False):
        path = f"{tmp_path}/{single}"
        lake.write_folders(rows, path, ["place"], single)
        assert tasks(spark, path) > 4 and spark.read.parquet(path).count() == 200


def test_only_a_busy_folder_gets_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lake, "ROWS_PER_FILE", 100)
    busy = spark.range(2000).select("id", F.when(F.col("id") % 2 == 0, "busy").when(F.col("id") % 4 == 1, F.concat(F.lit("p"), F.col("id") % 40)).alias("place"))
    lake.write_folders(busy, str(tmp_path / "t"), ["place"])
    found = {r.place: r["count"] for r in files(spark, str(tmp_path / "t")).collect()}
    assert found.pop("busy") > 3 and found.pop(None) > 1 and len(found) == 10 and set(found.values()) == {1}
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2000


def test_silver_of_many_places_is_written_by_many_tasks(spark, tmp_path):
    """The responses are made up; one has a field of the wrong type, which alone becomes null."""
    body = F.format_string('{"location": {"name": "p%d", "region": "r", "country": "c", "lat": %s, "lon": 2.5, "localtime": "2024-06-01 7:05"}}',
                           "id", F.when(F.col("id") == 3, '"north"').otherwise("1.5"))
    fetches = spark.range(200).select(F.col("id").alias("fetch_id"), F.lit(1).alias("run_id"), F.lit("q").alias("q"), F.current_timestamp().alias("requested_at"),
                                      F.lit(200).alias("status"), body.alias("body"), F.lit(None).alias("error"), F.lit(5).alias("latency_ms"))
    fetches.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in SCHEMAS["current_fetches"].split(", ")]).write.parquet(f"{tmp_path}/current_fetches.parquet")
    silver = current.current_bronze_to_silver(spark, str(tmp_path), f"{tmp_path}/work").collect()
    assert len(silver) == 200 and [(r.latitud, r.longitud) for r in silver if r.localidad in ("p3", "p4")].count((-1, 2)) == 1
    assert tasks(spark, f"{tmp_path}/work/silver/current") > 4


def test_a_second_write_replaces_only_its_own_folders(spark, tmp_path):
    path = str(tmp_path / "t")
    for values in ("(1, 'a'), (2, 'b'), (3, null)", "(4, 'b'), (5, 'c')"):
        lake.write_folders(spark.sql(f"SELECT * FROM VALUES {values} AS t(id, place)"), path, ["place"])
        assert not list((tmp_path / "t").rglob("*.parquet.crc"))
    assert {(r.id, r.place) for r in lake.read_folders(spark, path, "id int, place string").collect()} == {(1, "a"), (3, None), (4, "b"), (5, "c")}


def test_column_profile_parses_once_and_lists_many_places_in_few_tasks(spark, tmp_path):
    """The responses are made up; one place has an empty name, one no name."""
    name = F.when(F.col("id") == 0, '""').when(F.col("id") == 1, "null").otherwise(F.format_string('"p%d"', "id"))
    body = F.format_string('{"location": {"name": %s, "region": "r", "country": "c", "lat": 1.5, "lon": 2.5, "localtime": "2024-06-01 7:05"}}', name)
    values = {"fetch_id": F.col("id"), "run_id": F.lit(1), "q": F.lit("q"), "requested_at": F.current_timestamp(), "status": F.lit(200), "body": body,
              "error": F.lit(None), "latency_ms": F.lit(5)}
    spark.range(200).select(*[values[c.split()[0]].cast(c.split()[1]).alias(c.split()[0]) for c in SCHEMAS["current_fetches"].split(", ")]).write.parquet(
        f"{tmp_path}/current_fetches.parquet")
    spark.sparkContext.setJobGroup("profile", "profile of many places")
    try:
        found = current.column_profile(spark, str(tmp_path), f"{tmp_path}/work")
        assert found.inputFiles() and not [f for f in found.inputFiles() if "current_fetches" in f]
        counts = {(r.stage, r.column_name): (r.type, r.rows, r.non_null) for r in found.collect()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert counts["before", "localidad"] == ("string", 200, 199) and counts["before", "latitud"] == ("double", 200, 200)
    assert counts["after", "latitud"] == ("smallint", 198, 198) and len(counts) == 14
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("profile") for s in status.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 100
