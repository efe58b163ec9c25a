"""Order lines that arrived again with other amounts after the warehouse had kept a version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar import schemas
from orderstar.functions.numeric import round2_half_even

AMOUNTS = ("sales", "profit")


def ignored_corrections(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines whose sales or profit differ from those of the fact row with their row id.

    ``lines`` hold source, line_number, row_id, sales and profit as they arrived; amounts are
    rounded as cleaning rounds them. A null amount makes no difference, and a line
    whose row id the fact lacks, or is null, is left out. Every repeat of a differing line counts.
    """
    offered = lines.select("source", "line_number", "row_id", *[
        round2_half_even(c).cast(schemas.MONEY).alias(f"offered_{c}") for c in AMOUNTS])
    kept = fact.select("row_id", *[F.col(c).alias(f"kept_{c}") for c in AMOUNTS])
    sales, profit = [F.coalesce(F.col(f"offered_{c}") != F.col(f"kept_{c}"), F.lit(False))
                     for c in AMOUNTS]
    return offered.join(kept, "row_id").where(sales | profit).select(
        "source", "line_number", "row_id", "kept_sales", "offered_sales", "kept_profit",
        "offered_profit")
