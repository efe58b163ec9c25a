"""Load properties on the smallest tables: completeness, idempotence, retries."""

import pytest
from pyspark.sql import functions as F

from orderstar import schemas
from orderstar.operators import dimensions as Dm
from orderstar.operators.constraints import reason_counts
from orderstar.operators.star import resolve_lines, star_view
from orderstar.plans import incremental as INC
from orderstar.plans.initial_load import read_dimensions, run_initial_load
from orderstar.sources import tables
from orderstar.sources.csv_files import write_csv
from orderstar.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def loaded(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    result = run_initial_load(spark, small_dir, root)
    return result


def test_fact_plus_rejects_equals_staged(loaded):
    wh = loaded.warehouse
    staged = wh.count("staging")
    assert wh.count("fact_orders") + wh.count("load_rejects") == staged
    both = wh.read("fact_orders").join(wh.read("load_rejects"), "row_id")
    assert both.count() == 0
    assert loaded.clean.lines_read - loaded.clean.repeats_removed == staged


def test_keys_unique_and_star_keeps_every_line(loaded):
    wh = loaded.warehouse
    for table, key in [("dim_customers", "customer_key"), ("dim_product", "product_key"),
                       ("dim_geography", "geography_id"), ("fact_orders", "row_id"),
                       ("dim_calendar", "date_id")]:
        df = wh.read(table)
        assert df.select(key).distinct().count() == df.count(), table
    star = star_view(wh.read("fact_orders"), read_dimensions(wh))
    assert star.count() == wh.count("fact_orders")
    stored = wh.read("star_wide")
    assert stored.count() == wh.count("fact_orders")
    assert stored.select("row_id").distinct().count() == stored.count()


def test_second_run_changes_nothing(spark, loaded, small_dir):
    wh = loaded.warehouse
    before = {t: wh.read(t).orderBy(*wh.read(t).columns).collect()
              for t in schemas.DIMENSION_TABLES + ["fact_orders", "load_rejects", "star_wide"]}
    run_initial_load(spark, small_dir, wh.root)
    after = {t: wh.read(t).orderBy(*wh.read(t).columns).collect() for t in before}
    assert before == after


def test_product_margin_is_group_mean_half_up(spark):
    lines = spark.createDataFrame(
        [(1, "P", "c", "s", "box", 0.40), (2, "P", "c", "s", "box", 0.60),
         (3, "P", "c2", "s", "box", 0.90), (0, "Q", "c", "s", "box", None)],
        "row_id long, product_name string, product_category string, "
        "product_sub_category string, product_container string, product_base_margin double")
    got = {r.product_name: r for r in Dm.product_rows(lines).collect()}
    assert str(got["P"].product_base_margin) == "0.50" and got["P"].product_category == "c"
    assert got["Q"].product_base_margin is None


def test_catch_up_loads_each_file_once_and_survives_a_retry(spark, loaded, small_dir,
                                                            tmp_path_factory):
    wh = loaded.warehouse.extended_at(str(tmp_path_factory.mktemp("incremental")))
    batches = tables.read_increments(spark, small_dir)
    returns = tables.read_returns(spark, small_dir)
    managers = tables.read_managers(spark, small_dir)
    n_files = batches.select("file_name").distinct().count()

    # a run that fails right after staging its first file, then is repeated
    first = INC.next_pending(wh, batches)
    INC.stage_files(wh, [first], batches.where(F.col("file_name") == first), returns, managers)
    loads = INC.catch_up(spark, wh, batches, returns, managers)
    assert [f.file_name for f in loads] == sorted(f.file_name for f in loads)
    assert len(loads) == n_files
    for f in loads:
        assert f.lines == f.repeats_removed + f.skipped_existing + f.rejected + f.inserted
    ledger = wh.read("loaded_files").orderBy("id").collect()
    assert [r.file_name for r in ledger] == [f.file_name for f in loads]
    assert [r.id for r in ledger] == list(range(1, n_files + 1))
    fact_rows = wh.count("fact_orders")
    assert INC.catch_up(spark, wh, batches, returns, managers) == []
    assert wh.count("fact_orders") == fact_rows
    assert wh.count("staging") == 0
    assert wh.count("star_wide") == fact_rows
    audit = {r.file_name: r.inserted for r in wh.read("load_audit").collect()}
    assert sum(audit.values()) == fact_rows - loaded.warehouse.count("fact_orders")
    by_reason = reason_counts(wh.read_or_empty("increment_rejects"), wh.read("loaded_files"))
    per_file = {r.file_name: r.lines for r in
                by_reason.groupBy("file_name").agg(F.sum("lines").alias("lines")).collect()}
    rejected = {r.file_name: r.rejected for r in wh.read("load_audit").collect() if r.rejected}
    assert per_file == rejected
    assert by_reason.where(F.col("load_position").isNull()).count() == 0


def test_one_pass_equals_one_run_per_file(spark, loaded, small_dir, tmp_path):
    feed = (tables.read_increments(spark, small_dir), tables.read_returns(spark, small_dir),
            tables.read_managers(spark, small_dir))
    together, single = (loaded.warehouse.extended_at(str(tmp_path / name)) for name in ("a", "b"))
    loads = INC.catch_up(spark, together, *feed)
    assert loads == [INC.incremental_load(spark, single, *feed) for _ in loads]
    assert INC.incremental_load(spark, single, *feed) is None
    surrogates = {"customer_key", "product_key", "geography_id"}
    for table in ["star_wide", "increment_rejects", "dim_customers", "dim_product", "dim_geography",
                  "dim_calendar"]:
        got, want = (wh.read(table).drop(*surrogates) for wh in (together, single))
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), table


def test_pending_files_counts_missing_ledger_as_empty(spark, small_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "none"))
    pend = INC.pending_files(wh, tables.read_increments(spark, small_dir)).orderBy("position")
    names = [r.file_name for r in pend.collect()]
    assert names == sorted(names) and len(names) > 0


def test_views_answer_sql(spark, loaded, small_dir):
    from orderstar.plans.views import register_views
    wh = loaded.warehouse
    names = register_views(spark, wh, tables.read_returns(spark, small_dir),
                           tables.read_managers(spark, small_dir))
    assert names == ["connect_all_regions", "orders_with_returns_and_users",
                     "view_customer_summary"]
    assert spark.sql("SELECT count(*) FROM connect_all_regions").first()[0] == wh.count("staging")
    top = spark.sql("SELECT total_sales FROM view_customer_summary LIMIT 2").collect()
    assert top[0].total_sales >= top[1].total_sales


def test_rows_move_with_keys_in_place_of_texts(spark, loaded, small_dir):
    wh = loaded.warehouse
    dims = {t: F.broadcast(d) if t != "dim_customers" else d for t, d in read_dimensions(wh).items()}
    lines = wh.read("staging").where("outcome = 'insert'")
    rows = resolve_lines(lines, dims, tables.read_managers(spark, small_dir))
    texts = [f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"]
    assert rows.columns == [*wh.read("fact_orders").columns, "dim_customers"] and not texts
    # spelled out from those rows, the wide table is the one that the stored fact gives
    star = star_view(rows, dims)
    assert "Exchange hashpartitioning(_f_product" not in star._jdf.queryExecution().toString()
    assert star.exceptAll(star_view(wh.read("fact_orders"), read_dimensions(wh))).count() == 0
    assert star.count() == wh.count("star_wide")


def test_exported_lines_are_compressed_and_whole(spark, tmp_path):
    lines = spark.createDataFrame([(1, 'a "b", c'), (2, None)], "row_id long, product_name string")
    write_csv(lines, str(tmp_path / "lines"), compression="gzip")
    assert list((tmp_path / "lines").glob("*.csv.gz")) and not list((tmp_path / "lines").glob("*.csv"))
    back = spark.read.csv(str(tmp_path / "lines"), header=True, escape='"', schema=lines.schema)
    assert back.exceptAll(lines).count() == 0 and back.count() == 2
