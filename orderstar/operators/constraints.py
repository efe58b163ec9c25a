"""The warehouse's declared rules, checked as column expressions.

Rules, in check order: not-null of the required columns, character length of
the text columns, then ``manager:region`` (the line's region has a manager).
Incremental loads add ``unknown:<column>`` for segment, priority and ship mode
values that have no dimension row. The first broken rule is a line's reject
reason. All checks are projections plus small lookup joins; nothing shuffles
the lines themselves except where a lookup is too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar import schemas

UNKNOWN_CHECKS = [("segment_name", "dim_segment"), ("order_priority", "dim_orderpriority"),
                  ("ship_mode", "dim_shipmode")]

# The one rule that well-formed lines may break: their region has a manager.
MANAGER_RULE = "manager:region"


def shape_rules() -> list[tuple[str, Column]]:
    """(rule name, broken?) for every not-null and length rule, in check order."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in schemas.REQUIRED_COLUMNS]
    rules += [(f"length:{c}", F.length(F.col(c)) > limit) for c, limit in schemas.LENGTH_LIMITS]
    return rules


def broken_list(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of broken rules, in order (empty when none)."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(flagged, lambda x: x.isNotNull())


def with_manager_flag(lines: DataFrame, managers: DataFrame) -> DataFrame:
    """Add ``_has_manager``: the line's region equals some region of the manager list."""
    regions = (managers.select(F.col("region").alias("_mgr_region"))
               .where(F.col("_mgr_region").isNotNull()).distinct()
               .withColumn("_has_manager", F.lit(True)))
    joined = lines.join(regions, lines["region"] == regions["_mgr_region"], "left")
    return (joined.withColumn("_has_manager", F.coalesce(F.col("_has_manager"), F.lit(False)))
            .drop("_mgr_region"))


def with_violations(lines: DataFrame, managers: DataFrame, extra_rules=()) -> DataFrame:
    """Add ``violations`` (array of broken rule names, check order) and ``well_formed``.

    A line is well formed when it breaks no not-null or length rule; the manager
    rule and any ``extra_rules`` decide only whether it may enter the fact.
    """
    flagged = with_manager_flag(lines, managers)
    shape = shape_rules()
    mgr = (MANAGER_RULE, F.col("region").isNotNull() & ~F.col("_has_manager"))
    rules = shape + [mgr] + list(extra_rules)
    return (flagged.withColumn("violations", broken_list(rules))
            .withColumn("well_formed", F.size(broken_list(shape)) == 0)
            .drop("_has_manager"))


def check_constraints(lines: DataFrame, managers: DataFrame) -> DataFrame:
    """One row per staged line and broken rule: (row_id, rule)."""
    checked = with_violations(lines, managers)
    return (checked.select("row_id", F.explode("violations").alias("rule")))


def first_reason(col: str = "violations") -> Column:
    return F.try_element_at(F.col(col), F.lit(1))


def unknown_value_rules(lines: DataFrame, dims: dict[str, DataFrame]) -> tuple[DataFrame, list]:
    """Flag segment, priority and ship mode values that have no dimension row.

    Returns the lines with one ``_known_<column>`` flag per checked column and the
    matching ``unknown:<column>`` rules, in check order. Dimension value lists
    are distinct, so the left joins never multiply lines.
    """
    rules = []
    for column, table in UNKNOWN_CHECKS:
        flag = f"_known_{column}"
        known = (dims[table].select(F.col(column).alias(f"_v_{column}")).distinct()
                 .withColumn(flag, F.lit(True)))
        lines = (lines.join(known, lines[column] == known[f"_v_{column}"], "left")
                 .drop(f"_v_{column}"))
        rules.append((f"unknown:{column}",
                      F.col(column).isNotNull() & F.col(flag).isNull()))
    return lines, rules


def reason_counts(rejects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rejected lines per loaded file and reason, in load order: the audit a load operator watches.

    The partial counts are combined map-side before the shuffle, so the shuffled
    rows are bounded by files x reasons however many lines were rejected; the
    ledger (one row per loaded file) then supplies each file's load position.
    """
    counts = rejects.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))
    order = ledger.select("file_name", F.col("id").alias("load_position"))
    return (counts.join(order, "file_name", "left")
            .select("load_position", "file_name", "reason", "lines"))
