"""Cleaning of raw order lines into staged order lines.

Every step is a DataFrame -> DataFrame function over named columns, so the
whole cleaning is one lazy plan: narrow projections around a single shuffle
(the de-duplication by row id) and a join to the distinct returned orders.
Median filling needs aggregates over the cleaned rows; :func:`fill_medians`
takes the fill values as arguments so callers can materialise the rows first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar import schemas
from orderstar.functions.dates import ISO_DATE, US_DATE, parse_date
from orderstar.functions.numeric import round2_half_even
from orderstar.functions.text import pad_postal, trim_ws
from orderstar.operators.quantiles import exact_quantiles

# The size of the largest bitmap of repeated keys, in bits: 32 MB.
REPEATED_BITS = 2 ** 28

# The money and rate measures rounded to two places during cleaning.
ROUNDED_MEASURES = ("discount", "unit_price", "shipping_cost", "product_base_margin",
                    "profit", "sales")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def trim_strings(df: DataFrame, columns=None) -> DataFrame:
    """Strip outer Unicode white space from every string column (or the ones named)."""
    cols = set(columns) if columns is not None else set(string_columns(df))
    return df.select(*[trim_ws(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def pad_postal_code(df: DataFrame, column: str = "postal_code", width: int = 5) -> DataFrame:
    return df.withColumn(column, pad_postal(column, width))


def round_measures(df: DataFrame, columns=ROUNDED_MEASURES) -> DataFrame:
    """Round those of the named measures that are present, as a float column is scaled."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: round2_half_even(c) for c in present})


def dedup_keep_first(df: DataFrame, key: str | tuple = "row_id",
                     order=("file_rank", "line_number")) -> DataFrame:
    """Keep the first row per key (null is one key) in the given order.

    ``key`` is a column name or a tuple of them. ``row_number() == 1`` lets Spark
    cut each map partition to one row per key before the shuffle, so a key
    holding a large share of the rows stays cheap.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return (df.withColumn("_first", F.row_number().over(w))
            .where(F.col("_first") == 1).drop("_first"))


def repeated_hashes(df: DataFrame, keys: list[str]) -> DataFrame:
    """``_hash`` of each key that more than one row has; only hashes move between tasks."""
    return (df.groupBy(F.xxhash64(*keys).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > 1).select("_hash").checkpoint())


def split_by_hashes(df: DataFrame, keys: list[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be among ``hashes``, and those whose key surely isn't.

    The hashes set bits in a bitmap that every task gets, so no row moves. A few rows are among
    the first because they share a bit by chance. ``hashes`` is read several times.
    """
    bits = F.lit(max(1, min(64 * hashes.count(), REPEATED_BITS)))
    slot = F.pmod(F.col("_hash"), bits)
    bitmap = (hashes.groupBy(F.bitmap_bucket_number(slot).alias("_bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits")))
    slot = F.pmod(F.xxhash64(*keys), bits)
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    marked = df.join(F.broadcast(bitmap), F.bitmap_bucket_number(slot) == F.col("_bucket"), "left")
    return marked.where(found).select(*df.columns), marked.where(~found).select(*df.columns)


def drop_repeats(df: DataFrame, key: str | tuple = "row_id",
                 order=("file_rank", "line_number")) -> DataFrame:
    """The rows of :func:`dedup_keep_first`, for wide rows of which few share a key.

    Only rows that may share their key move, to be compared by key and order; the others stay
    where they are. ``df`` is read several times.
    """
    keys = [key] if isinstance(key, str) else list(key)
    shared, single = split_by_hashes(df, keys, repeated_hashes(df, keys))
    return single.unionByName(dedup_keep_first(shared, key, order))


def parse_dates(df: DataFrame, columns=("order_date", "ship_date"),
                formats=(ISO_DATE, US_DATE)) -> DataFrame:
    return df.withColumns({c: parse_date(c, formats) for c in columns})


def shipping_days(df: DataFrame, order_col: str = "order_date",
                  ship_col: str = "ship_date") -> DataFrame:
    return df.withColumn("shipping_days", F.datediff(F.col(ship_col), F.col(order_col)))


def returned_orders(returns: DataFrame) -> DataFrame:
    """Distinct returned order ids; status and repeats are ignored."""
    return (returns.select(F.col("order_id").alias("_returned_order"))
            .where(F.col("_returned_order").isNotNull()).distinct())


def flag_returned(df: DataFrame, returns: DataFrame, column: str = "is_returned",
                  keep_existing: bool = False) -> DataFrame:
    """True when the line's order id is a returned order; a null order id gives false.

    With ``keep_existing`` a non-null flag already on the line wins and the lookup
    only fills nulls. The lookup side is distinct, so no line is ever multiplied.
    """
    flagged = df.join(returned_orders(returns),
                      F.col("order_id") == F.col("_returned_order"), "left")
    looked_up = F.col("_returned_order").isNotNull()
    value = F.coalesce(F.col(column), looked_up) if keep_existing else looked_up
    return flagged.withColumn(column, value).drop("_returned_order")


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, null_count) for every column holding at least one null."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count"))
        for c in df.columns])).alias("p")).select("p.*")
    return stacked.where(F.col("null_count") > 0)


@dataclass
class FillPlan:
    """Per-column fill values and null counts for median imputation."""

    values: dict = field(default_factory=dict)      # column -> fill value (None when all null)
    nulls: dict = field(default_factory=dict)       # column -> null count before filling
    columns: list = field(default_factory=list)     # imputable columns, in table order
    profile: list = field(default_factory=list)     # (column, null count) for every column

    def report_rows(self):
        """(column_name, fill_value, filled) for imputable columns that hold nulls."""
        rows = []
        for c in self.columns:
            n = self.nulls.get(c, 0)
            if n > 0:
                v = self.values.get(c)
                rows.append((c, None if v is None else float(v), 0 if v is None else int(n)))
        return rows


def plan_median_fill(df: DataFrame, exclude=schemas.ID_COLUMNS, exact: bool = True,
                     accuracy: int = 10000) -> FillPlan:
    """Null count of every column (one aggregate) and the median of each numeric one.

    ``exact`` finds each median by distributed ranking (see ``operators.quantiles``);
    otherwise ``percentile_approx`` with the given accuracy bounds the memory.
    """
    numeric = numeric_columns(df, exclude=exclude)
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n__{i}") for i, c in enumerate(df.columns)]
    if not exact:
        aggs += [F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m__{i}")
                 for i, c in enumerate(numeric)]
    row = df.agg(*aggs).first()
    plan = FillPlan(columns=numeric)
    for i, c in enumerate(df.columns):
        plan.profile.append((c, int(row[f"n__{i}"])))
        plan.nulls[c] = int(row[f"n__{i}"])
    if exact and numeric:
        # one (column, value) row per numeric cell, so every column's median is found in
        # one distributed pass; the result has one row per column
        cells = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
            for c in numeric])).alias("cell")).select("cell.*")
        medians = exact_quantiles(cells, "value", [0.5], group="column").collect()
        found = {r["column"]: r["q0"] for r in medians}
        plan.values = {c: found.get(c) for c in numeric}
    else:
        for i, c in enumerate(numeric):
            plan.values[c] = row[f"m__{i}"]
    return plan


def fill_medians(df: DataFrame, plan: FillPlan, as_double=("quantity", "shipping_days")) -> DataFrame:
    """Replace nulls of imputable columns with their fill values; ids are untouched."""
    updates = {}
    for c in plan.columns:
        col = F.col(c).cast("double") if c in as_double else F.col(c)
        v = plan.values.get(c)
        updates[c] = F.coalesce(col, F.lit(float(v)).cast(col_type(df, c, as_double))) \
            if v is not None else col
    for c in as_double:
        if c in df.columns and c not in updates:
            updates[c] = F.col(c).cast("double")
    return df.withColumns(updates)


def fill_group_medians(df: DataFrame, group: str, exclude=schemas.ID_COLUMNS) -> DataFrame:
    """Fill each numeric gap (ids excepted) with its column's exact median within its group.

    Every numeric cell becomes a (group and column, value) row, so the medians of
    all columns of all groups are found in one distributed pass; the fill values
    (groups x columns) are joined back by group. A column with no value in a
    group keeps its nulls there.
    """
    numeric = numeric_columns(df, exclude=tuple(exclude) + (group,))
    if not numeric:
        return df
    sep = "\u001f"
    cells = df.select(F.col(group), F.explode(F.array(*[
        F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value"))
        for c in numeric])).alias("_cell")).select(
        F.concat_ws(sep, F.col(group), F.col("_cell._column")).alias("_gc"), "_cell._value")
    medians = exact_quantiles(cells, "_value", [0.5], group="_gc").select(
        F.element_at(F.split("_gc", sep, 2), 1).alias(group),
        F.element_at(F.split("_gc", sep, 2), 2).alias("_column"), F.col("q0").alias("_m"))
    wide = medians.groupBy(group).pivot("_column", numeric).agg(F.first("_m"))
    wide = wide.select(group, *[F.col(c).alias(f"_m_{c}") for c in numeric])
    filled = df.join(wide, group, "left")
    return filled.select(*[
        F.coalesce(F.col(c), F.col(f"_m_{c}").cast(df.schema[c].dataType)).alias(c)
        if c in numeric else F.col(c) for c in df.columns])


def col_type(df: DataFrame, name: str, as_double=()) -> str:
    if name in as_double:
        return "double"
    return df.schema[name].dataType.simpleString()


def rename_regional(df: DataFrame) -> DataFrame:
    """Regional file names -> staging names."""
    return df.withColumnsRenamed({"customer_segment": "segment_name",
                                  "quantity_ordered_new": "quantity"})


def clean_lines(lines: DataFrame, returns: DataFrame, order=("file_rank", "line_number"),
                date_formats=(ISO_DATE, US_DATE), keep_flag: bool = False,
                key: tuple = ("row_id",), dedup=dedup_keep_first) -> DataFrame:
    """Regional or conformed lines -> staged lines before median filling.

    Steps: de-duplicate by row id keeping the first line in ``order``; trim text;
    pad postal codes; round measures; parse dates; shipping days; return flag.
    The ordering columns are kept so callers can report on them. ``dedup`` is the function
    that de-duplicates: :func:`dedup_keep_first` or :func:`drop_repeats`.
    """
    df = dedup(lines, key, order)
    text = [c for c in string_columns(df) if c != "file_name"]
    df = trim_strings(df, text)
    df = pad_postal_code(df)
    df = round_measures(df)
    df = parse_dates(df, ("order_date", "ship_date"), date_formats)
    df = shipping_days(df)
    if "is_returned" not in df.columns:
        df = df.withColumn("is_returned", F.lit(None).cast("boolean"))
    df = flag_returned(df, returns, keep_existing=keep_flag)
    return df


def to_staging_layout(df: DataFrame, extra=()) -> DataFrame:
    """Select staging columns in order with staging types (plus any ``extra`` columns first)."""
    cols = [F.col(c) for c in extra]
    for name, dtype in schemas.STAGING_FIELDS:
        cols.append(F.col(name).cast(dtype).alias(name))
    return df.select(*cols)


def conform_batch_columns(batch: DataFrame) -> DataFrame:
    """Incremental-file lines -> staging names, binding by name.

    ``segment`` becomes ``segment_name``; ``is_returned`` 1/0 becomes true/false and
    anything else null. A missing required column fails with an error naming it.
    """
    missing = [c for c in schemas.INCREMENT_REQUIRED if c not in batch.columns]
    if missing:
        raise ValueError(f"increment lines lack required column(s): {', '.join(missing)}")
    df = batch.withColumnRenamed("segment", "segment_name")
    flag = F.col("is_returned")
    df = df.withColumn("is_returned", F.when(flag == 1, F.lit(True))
                       .when(flag == 0, F.lit(False)).otherwise(F.lit(None).cast("boolean")))
    cols = ["file_name", "line_number"] + [n for n, _ in schemas.STAGING_FIELDS
                                           if n not in ("shipping_days",)]
    return df.select(*cols)
