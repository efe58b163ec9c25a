"""Physical plans of the reports: scans read only what a query needs.

Reports read the stored wide star table, which is partitioned by order year.
A report must read only its own columns (column pruning reaches the Parquet
scan), a period filter must prune year folders instead of filtering rows, and
the hot path must stay inside generated code rather than Python.
"""

import re

from pyspark.sql import functions as F

from orderstar.operators import cleaning as C
from orderstar.operators import reports as R
from orderstar.plans import queries as Q
from orderstar.sources import tables


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_its_columns(spark, small_dir):
    rows = Q.star(spark, small_dir, ["region", "sales"])
    plan = physical_plan(R.region_mean_sales(rows))
    schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    read = schema.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert sorted(re.findall(r"(?:^|,)(\w+):", read)) == ["region", "sales"]
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_year_filter_prunes_partitions(spark, small_dir):
    rows = Q.star(spark, small_dir, ["year", "sales"])
    year = rows.agg(F.min("year")).first()[0]
    plan = physical_plan(rows.where(F.col("year") == year).agg(F.sum("sales")))
    assert "PartitionFilters: [isnotnull(year" in plan
    assert re.search(rf"\(year#\d+ = {year}\)", plan)
    # the pruned scan still answers the same as a full scan filtered by rows
    full = Q.star(spark, small_dir, ["year", "sales"]).toPandas()
    want = full.loc[full["year"] == year, "sales"].sum()
    got = rows.where(F.col("year") == year).agg(F.sum("sales")).first()[0]
    assert abs(float(got) - float(want)) < 1e-6


def test_region_filter_is_pushed_to_the_scan(spark, small_dir):
    rows = Q.star(spark, small_dir, ["region", "customer_name", "sales", "profit", "order_id"])
    plan = physical_plan(R.top_customers_in_region(rows, "East", 3))
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,East)]" in plan


def limited_before_shuffle(plan: str, limit: int) -> bool:
    """Whether a partial window group limit of ``limit`` runs below the first hash exchange."""
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    return any("WindowGroupLimit" in line and f", {limit}, Partial" in line
               for line in lines[exchange + 1:])


def test_dedup_cuts_repeats_before_the_shuffle(spark, small_dir):
    # a row id repeated across many lines collapses to one line per task before it moves
    # (the query itself returns stored rows, so the plan is that of the step it runs)
    lines = tables.union_regions(spark, small_dir)
    assert limited_before_shuffle(physical_plan(C.dedup_keep_first(lines)), 1)


def test_region_sample_keeps_at_most_n_per_task_before_the_shuffle(spark, small_dir):
    # four regions: without the partial limit each region's lines would meet in one task
    assert limited_before_shuffle(physical_plan(Q.sample_per_region(spark, small_dir)), 500)


def test_lines_find_their_manager_without_moving(spark):
    from orderstar import schemas
    from orderstar.operators.star import resolve_lines
    from orderstar.session import setting

    def table(schema):
        return spark.createDataFrame(spark.sparkContext.emptyRDD(), schema)

    dims = {name: table(schemas.WAREHOUSE[name]) for name in schemas.DIMENSION_TABLES}
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):  # no estimate is small enough
        plan = physical_plan(resolve_lines(table(schemas.STAGED_BATCH), dims, table(schemas.MANAGERS)))
    by_region = [line for line in plan.splitlines() if "Join [region#" in line]
    assert len(by_region) == 1 and "BroadcastHashJoin" in by_region[0]
