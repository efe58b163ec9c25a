"""The key audit, ignored corrections, stored reports and the bucketed fact."""

import re

from pyspark.sql import functions as F

from orderstar import schemas
from orderstar.operators.corrections import ignored_corrections
from orderstar.operators.key_audit import PRIMARY_KEYS, audit_keys
from orderstar.plans import fact_upkeep
from orderstar.session import setting
from orderstar.sources import warehouse
from orderstar.sources.buckets import open_buckets, rows_of_keys, store_in_buckets


def test_audit_counts_null_shared_and_dangling_keys(spark):
    def rows(table, values):
        fields = schemas.WAREHOUSE[table].fields
        return spark.createDataFrame(values, ", ".join(
            f"{f.name} long" for f in fields[:len(values[0])])) if values else spark.createDataFrame(
            [], ", ".join(f"{f.name} long" for f in fields))
    one = [(1, 1)]
    tables = {t: rows(t, one) for t in PRIMARY_KEYS}
    tables["dim_customers"] = rows("dim_customers", [(1, 5), (1, 6), (2, 6), (None, 7)])
    tables["dim_manager"] = rows("dim_manager", [])
    #         row customer product place order ship segment priority manager ship mode
    tables["fact_orders"] = rows("fact_orders", [(1, 1, 1, 1, 1, 1, 1, 1, 1, 1),
                                                 (2, 3, None, 1, 9, 1, 1, 1, 1, 1)])
    got = {r.constraint_name: (r.rows_checked, r.violations) for r in audit_keys(tables).collect()}
    assert len(got) == 23
    assert {k: v for k, v in got.items() if v[1]} == {
        "primary_key:dim_customers.customer_key": (4, 3), "unique:dim_customers.customer_id": (4, 2),
        "foreign_key:fact_orders.customer_id": (2, 1), "foreign_key:fact_orders.product_id": (2, 1),
        "foreign_key:fact_orders.order_date_id": (2, 1), "foreign_key:fact_orders.manager_id": (2, 2)}
    assert got["primary_key:dim_manager.manager_id"] == (0, 0)


def test_only_lines_with_other_amounts_are_corrections(spark):
    fact = spark.createDataFrame([(1, "10.00", "1.00"), (2, "5.00", "2.00")],
                                 "row_id long, sales string, profit string").select(
        "row_id", *[F.col(c).cast(schemas.MONEY).alias(c) for c in ("sales", "profit")])
    lines = spark.createDataFrame(
        [("East", 1, 1, 10.001, 1.0), ("East", 2, 1, 11.0, 1.0), ("East", 3, 1, 11.0, None),
         ("West", 1, 2, None, 2.0), ("West", 2, 2, None, 3.0), ("West", 3, 9, 1.0, 1.0),
         ("West", 4, None, 1.0, 1.0)],
        "source string, line_number long, row_id long, sales double, profit double")
    got = sorted((r.source, r.line_number) for r in ignored_corrections(lines, fact).collect())
    assert got == [("East", 2), ("East", 3), ("West", 2)]


def test_key_lookups_read_only_their_buckets(spark, tmp_path):
    path = str(tmp_path / "fact")
    rows = spark.range(100).select(F.col("id").alias("row_id"), (F.col("id") * 2).alias("twice"))
    store_in_buckets(rows.where("row_id < 90"), "lines_in_buckets", path, "row_id", 8)
    table = store_in_buckets(rows.where("row_id >= 90"), "lines_in_buckets", path, "row_id", 8,
                             append=True)
    assert table.exceptAll(rows).count() == 0 and table.count() == 100
    # let the plan name the buckets it opens even where no join makes use of them
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", False)
    # another session's catalog doesn't know the table yet: declare it again over the same files
    opened = open_buckets(spark, "lines_opened_again", path, rows.schema, "row_id", 8)
    for stored in (table, opened):
        found = rows_of_keys(stored, "row_id", [3, 95])
        assert sorted(r.twice for r in found.collect()) == [6, 190]
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert int(re.search(r"SelectedBucketsCount: (\d+) out of 8", plan)[1]) <= 2
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    spark.sql("DROP TABLE lines_in_buckets")
    spark.sql("DROP TABLE lines_opened_again")


def test_earlier_results_survive_a_replace(spark, tmp_path):
    wh = warehouse.Warehouse(spark, str(tmp_path / "wh"))
    assert not wh.exists("report")
    wh.replace("report", spark.range(3))
    first = wh.read("report")
    wh.replace("report", wh.read("report").where("id > 0"))
    wh.append("report", spark.range(9, 10))
    assert sorted(r.id for r in first.collect()) == [0, 1, 2]
    assert sorted(r.id for r in wh.read("report").collect()) == [1, 2, 9]


def fact_rows(spark, rows):
    """Fact rows with a row id and an order date; everything else is the same."""
    columns = [F.lit(1).cast(f.dataType).alias(f.name) for f in schemas.WAREHOUSE["fact_orders"].fields
               if f.name not in ("row_id", "order_date_id", "is_returned")]
    return spark.createDataFrame(rows, "row_id long, order_date_id int").select(
        "*", *columns, F.lit(False).alias("is_returned"))


def test_files_of_a_year_follow_its_size(spark, tmp_path, monkeypatch):
    wh = warehouse.Warehouse(spark, str(tmp_path / "wh"))
    rows = [(n, 20130000 + n % 4 * 10000 + 101) for n in range(400)]
    wh.append("fact_orders", fact_rows(spark, rows).repartition(40))
    files = wh.read("fact_orders").inputFiles()
    assert len(files) == 4 and len({f.split("order_year=")[1][:4] for f in files}) == 4
    assert wh.read("fact_orders").columns == schemas.WAREHOUSE["fact_orders"].fieldNames()


def test_only_folders_with_the_asked_ids_are_opened(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "IDS_PER_FOLDER", 100)
    wh = warehouse.Warehouse(spark, str(tmp_path / "wh"))
    wh.append("loaded_ids", spark.range(1000).select(
        F.col("id").alias("row_id"), warehouse.id_folder("id").alias("id_folder")))
    asked = spark.createDataFrame([(5,), (5,), (777,), (None,), (5000,)], "row_id long")
    found = wh.loaded_ids(asked)
    assert sorted(r.row_id for r in found.collect()) == [5, 777]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*id_folder#\d+L? IN \((0|7|50),(0|7|50),(0|7|50)\)", plan), plan


def test_rows_without_a_correction_do_not_move(spark, tmp_path, monkeypatch):
    wh = warehouse.Warehouse(spark, str(tmp_path / "wh"))
    rows = fact_rows(spark, [(n, 20130101 + n % 2 * 10000) for n in range(50)])
    wh.append("fact_orders", rows)
    wh.append("star_wide", rows.withColumns({"year": F.lit(2013), "region": F.lit("East")}))
    new = spark.createDataFrame([(7, 9, None), (99, 9, 9)], "row_id long, sales int, profit int").withColumns(
        {c: F.lit(None).cast("int") for c in fact_upkeep.CORRECTED[2:]})
    plans, replace = [], wh.replace

    def noted(name, df, **how):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return replace(name, df, **how)
    monkeypatch.setattr(wh, "replace", noted)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        fact_upkeep.apply_corrections(wh, new)
    for table in ("fact_orders", "star_wide"):
        got = {r.row_id: (int(r.sales), int(r.profit)) for r in wh.read(table).collect()}
        assert got == {n: (9 if n == 7 else 1, 1) for n in range(50)}, table
    for plan in plans:
        uncorrected = re.split(r"\n   \+- ", plan[max(0, plan.find("Union")):])[0]
        assert "hashpartitioning(row_id" not in uncorrected, plan
