"""Cleaning job: regional order tables -> staged order lines, with its reports.

The cleaned rows are checkpointed once before median filling, so the raw
scan and the de-duplication shuffle run a single time although the rows feed
both the null/median aggregate and the filled output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import cleaning as C
from orderstar.sources import tables
from orderstar.sources.warehouse import Warehouse


def region_file_name():
    """The regional table a line came from, by its file rank."""
    return F.element_at(F.array(*[F.lit(t) for t in tables.REGIONAL_TABLES]), F.col("file_rank"))


@dataclass
class CleanResult:
    staged: DataFrame          # staged lines (file_name + staging columns), medians filled
    before_fill: DataFrame     # the same rows before median filling
    fill: C.FillPlan           # null counts and medians
    lines_read: int
    repeats_removed: int

    def null_profile_rows(self):
        return [(c, n) for c, n in self.fill.profile if n > 0 and c != "file_name"]


def rows_before_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned regional lines in the staging layout, with their gaps."""
    lines = C.rename_regional(tables.union_regions(spark, source_dir))
    returns = tables.read_returns(spark, source_dir)
    cleaned = C.clean_lines(lines, returns, order=("file_rank", "line_number"), dedup=C.drop_repeats)
    return C.to_staging_layout(cleaned.withColumn("file_name", region_file_name()),
                               extra=["file_name"])


def clean_regional(spark: SparkSession, source_dir: str, exact_median: bool = True,
                   work: Warehouse | None = None) -> CleanResult:
    """Clean the regional tables; with ``work`` the rows before filling are written
    there as Parquet, otherwise they are checkpointed."""
    before = rows_before_fill(spark, source_dir)
    before = (work.materialize("clean_before_fill", before) if work is not None
              else before.checkpoint(eager=True))
    fill = C.plan_median_fill(before.drop("file_name"), exact=exact_median)
    staged = C.fill_medians(before, fill)
    read = tables.union_regions(spark, source_dir).count()
    kept = before.count()
    return CleanResult(staged, before, fill, read, read - kept)
