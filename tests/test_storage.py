"""Day-partitioned tables: restated days, emptied days, untouched days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.plans import storage

D = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(60)]


def _days(spark, path):
    return sorted((r["sale_date"], r["n"]) for r in storage.read_partitioned(spark, path).collect())


def test_restated_days_replace_and_empty(spark, tmp_path):
    path = str(tmp_path / "fact")
    schema = "n int, sale_date date"
    storage.restate_days(spark.createDataFrame([(1, D[0]), (2, D[1]), (3, D[40])], schema), path, D)
    new = spark.createDataFrame([(4, D[40]), (5, D[41])], schema)
    for _ in range(2):
        storage.restate_days(new, path, [D[1], D[40], D[41]])
        assert _days(spark, path) == [(D[0], 1), (D[40], 4), (D[41], 5)]
    storage.restate_days(new.limit(0), path, D)
    assert _days(spark, path) == []
    assert storage.days_in_table(spark, path) == {D[0], D[1], D[40], D[41]}


def test_days_that_turn_out_empty_only_when_run(spark, tmp_path):
    path = str(tmp_path / "fact")
    rows = spark.createDataFrame([(1, D[0]), (2, D[1])], "n int, sale_date date")
    storage.restate_days(rows, path, D)
    storage.overwrite_table(rows, str(tmp_path / "source"))
    source = spark.read.parquet(str(tmp_path / "source"))
    none = source.groupBy("sale_date").agg(F.sum("n").cast("int").alias("n")).where("n > 100").select("n", "sale_date")
    storage.restate_days(none, path, [D[1]])
    assert _days(spark, path) == [(D[0], 1)]


def test_outputs_of_two_exports_stay_apart(spark):
    one = storage.output_folder(spark, "/data/one", "members")
    assert one == storage.output_folder(spark, "/data/one/", "members")
    assert one != storage.output_folder(spark, "/data/two", "members")


def test_large_input_gets_more_shuffle_partitions(spark, tmp_path, monkeypatch):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    path = str(tmp_path / "some table")
    spark.range(10_000).write.parquet(path)
    with storage.partitions_for(spark.read.parquet(path)):
        assert spark.conf.get(setting) == before
    monkeypatch.setattr(storage, "PARTITION_BYTES", 1_000)
    with storage.partitions_for(spark.read.parquet(path), spark.range(3)):
        assert int(spark.conf.get(setting)) >= 40
    assert spark.conf.get(setting) == before
