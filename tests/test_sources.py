"""Declared inputs and the warehouse store: missing columns, null keys and failed writes."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from orderstar.sources import tables, warehouse
from orderstar.sources.warehouse import Warehouse


def test_a_missing_column_stops_the_job_with_its_name(spark, small_dir, tmp_path):
    feed = spark.read.parquet(tables.table_path(small_dir, "order_batches"))
    feed.drop("city").write.parquet(tables.table_path(str(tmp_path), "order_batches"))
    with pytest.raises(ValueError, match="city"):
        tables.read_increments(spark, str(tmp_path))


def test_null_keys_are_inserted_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, None), (None, "a"), (None, None)], "k long, name string")
    assert wh.insert_if_absent("notes", rows, ["k", "name"]) == 3
    assert wh.insert_if_absent("notes", rows, ["k", "name"]) == 0


def test_an_unfinished_first_write_is_no_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    os.makedirs(wh.path("notes"))  # what a failed write leaves
    assert not wh.exists("notes")


def test_many_tasks_can_share_a_file_of_arranged_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "ROW_GROUP_BYTES", 64 * 1024)
    rows = spark.range(100_000).withColumn("order_date_id", F.lit(20130101))
    stored = Warehouse(spark, str(tmp_path)).materialize("lines", rows, like="fact_orders")
    [file] = tmp_path.glob("_work/*/*/*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 1 and stored.count() == 100_000


def test_an_extension_stores_only_what_is_added(spark, tmp_path):
    base = Warehouse(spark, str(tmp_path / "a"))
    base.append("notes", spark.range(2))
    more = base.extended_at(str(tmp_path / "b"), ["notes"])
    assert more.insert_if_absent("notes", spark.range(5), ["id"]) == 3
    again = base.extended_at(str(tmp_path / "b"), ["notes"])
    assert (base.count("notes"), again.count("notes"), again.added("notes").count()) == (2, 5, 3)
