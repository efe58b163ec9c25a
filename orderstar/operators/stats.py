"""Regional sales statistics as distributed Spark jobs.

* Correlations: one aggregate pass with ``regr_sxx/syy/sxy`` for every pair.
* Exact quantiles: distributed ranking (``operators.quantiles``);
  ``percentile_approx`` variants trade exactness for a single pass.
* Kruskal-Wallis: mid-ranks from value counts and prefix sums computed per
  value bucket (buckets from approximate quantiles), so no task sorts all lines.
* Shapiro-Wilk: per region on the seeded sample, whose size is bounded by n.
"""

from __future__ import annotations

import itertools

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.numeric import exact_mean_half_up, log1p_value
from orderstar.functions import swilk
from orderstar.functions.swilk import chi2_sf
from orderstar.operators.quantiles import exact_quantiles

# The per-group test runs in Python workers; ship its small helper module with the
# function instead of requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(swilk)

CORRELATION_COLUMNS = ["sales", "profit", "quantity", "discount", "unit_price", "shipping_cost",
                       "is_returned", "product_base_margin", "year", "month_number", "quarter"]


# -- correlations -----------------------------------------------------------------------
def correlation_pairs(star: DataFrame, columns=CORRELATION_COLUMNS, places: int = 4) -> DataFrame:
    """Pearson r of every unordered pair over rows where both values exist.

    Null when either column is constant over those rows or fewer than two remain.
    Two aggregate passes: the first finds each column's mean and null count; the
    second sums products of mean-shifted values (shifting keeps the sums
    numerically stable). Pairs of columns without nulls share the per-column
    sums; only pairs touching a column with nulls need masked sums of their own.
    """
    # not cached: both passes rescan the eleven columns from columnar storage, which is
    # cheaper than holding a copy of every line in executor storage
    x = star.select(*[F.col(c).cast("int").cast("double").alias(c) if c == "is_returned"
                      else F.col(c).cast("double").alias(c) for c in columns])
    first = x.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
                  *[F.count_if(F.col(c).isNull()).alias(f"z_{i}") for i, c in enumerate(columns)],
                  F.count(F.lit(1)).alias("rows")).first()
    mean = {c: (first[f"m_{i}"] or 0.0) for i, c in enumerate(columns)}
    has_nulls = {c: first[f"z_{i}"] > 0 for i, c in enumerate(columns)}
    d = {c: F.col(c) - F.lit(mean[c]) for c in columns}
    pairs = [tuple(sorted(p)) for p in itertools.combinations(columns, 2)]
    aggs = {}
    for c in columns:
        aggs[f"s1|{c}"] = F.sum(d[c])
        aggs[f"s2|{c}"] = F.sum(d[c] * d[c])
        aggs[f"n|{c}"] = F.count(c)
    for a, b in pairs:
        aggs[f"sab|{a}|{b}"] = F.sum(d[a] * d[b])
        if has_nulls[a] or has_nulls[b]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs[f"n|{a}|{b}"] = F.count_if(both)
            aggs[f"sa|{a}|{b}"] = F.sum(F.when(both, d[a]))
            aggs[f"sb|{a}|{b}"] = F.sum(F.when(both, d[b]))
            aggs[f"saa|{a}|{b}"] = F.sum(F.when(both, d[a] * d[a]))
            aggs[f"sbb|{a}|{b}"] = F.sum(F.when(both, d[b] * d[b]))
    keys = list(aggs)
    got = x.agg(*[aggs[k].alias(f"a{i}") for i, k in enumerate(keys)]).first()
    v = {k: got[f"a{i}"] for i, k in enumerate(keys)}
    rows = []
    for a, b in pairs:
        if has_nulls[a] or has_nulls[b]:
            n, sa, sb = v[f"n|{a}|{b}"], v[f"sa|{a}|{b}"], v[f"sb|{a}|{b}"]
            saa, sbb = v[f"saa|{a}|{b}"], v[f"sbb|{a}|{b}"]
        else:
            n, sa, sb = v[f"n|{a}"], v[f"s1|{a}"], v[f"s1|{b}"]
            saa, sbb = v[f"s2|{a}"], v[f"s2|{b}"]
        rows.append((a, b, _pearson(n, sa, sb, saa, sbb, v[f"sab|{a}|{b}"], places)))
    return star.sparkSession.createDataFrame(
        rows, "column_1 string, column_2 string, correlation double")


def _pearson(n, sa, sb, saa, sbb, sab, places):
    if not n or n < 2 or sa is None or sb is None:
        return None
    cxx = saa - sa * sa / n
    cyy = sbb - sb * sb / n
    cxy = sab - sa * sb / n
    # a constant column leaves only rounding noise in its centred sum of squares
    if cxx <= 1e-12 * max(saa, 1e-300) or cyy <= 1e-12 * max(sbb, 1e-300):
        return None
    if cxx <= 0 or cyy <= 0:
        return None
    r = max(-1.0, min(1.0, cxy / (cxx * cyy) ** 0.5))
    return _round_half_up(r, places)


def _round_half_up(x: float, places: int) -> float:
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def correlation_extremes(pairs: DataFrame, k: int = 3) -> DataFrame:
    valid = pairs.where(F.col("correlation").isNotNull())
    hi = (valid.orderBy(F.desc("correlation"), "column_1", "column_2").limit(k)
          .withColumn("extreme", F.lit("highest")))
    lo = (valid.orderBy(F.asc("correlation"), "column_1", "column_2").limit(k)
          .withColumn("extreme", F.lit("lowest")))
    cols = ["extreme", "column_1", "column_2", "correlation"]
    return hi.select(*cols).unionByName(lo.select(*cols))


# -- sampling ---------------------------------------------------------------------------
def seeded_digest(seed: int, key: str):
    """Lowercase hex MD5 of 'seed:key', a partition-independent random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def sample_per_group(df: DataFrame, group: str, key: str = "row_id", n: int = 500,
                     seed: int = 42) -> DataFrame:
    """At most n rows per group, the first by seeded digest; no replacement.

    The ``row_number() <= n`` filter is planned as a window group limit: every
    task keeps at most n rows per group before the shuffle, so a group holding a
    large share of the rows never reaches one task whole.
    """
    w = Window.partitionBy(group).orderBy(seeded_digest(seed, key), F.col(key))
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= n).drop("_pos")


# -- normality --------------------------------------------------------------------------
def normality_by_group(sample: DataFrame, group: str, value_col: str = "x",
                       alpha: float = 0.05) -> DataFrame:
    """Shapiro-Wilk per group on bounded samples (null w and p below 3 values or if constant)."""
    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        vals = pdf[value_col].dropna().to_numpy(dtype=float)
        w, p = swilk.shapiro_wilk(vals)
        return pd.DataFrame({group: [pdf[group].iloc[0]], "n": [int(vals.size)], "w": [w],
                             "p_value": [p], "is_normal": [None if p is None else bool(p > alpha)]})
    schema = f"{group} string, n long, w double, p_value double, is_normal boolean"
    return sample.select(group, value_col).groupBy(group).applyInPandas(test, schema)


def normality_by_region(star: DataFrame, n: int = 500, seed: int = 42) -> DataFrame:
    sample = sample_per_group(star.select("region", "row_id", "sales"), "region", "row_id", n, seed)
    return normality_by_group(sample.withColumn("x", log1p_value("sales")), "region")


# -- rank test --------------------------------------------------------------------------
def _value_buckets(values: DataFrame, value: str, buckets: int) -> DataFrame:
    """Attach a bucket id from approximate quantiles of the distinct values."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = values.agg(F.percentile_approx(value, probs, 10000)).first()[0] or []
    bounds = sorted(set(float(b) for b in bounds if b is not None))
    if not bounds:
        return values.withColumn("_bucket", F.lit(0))
    # bucket = number of bounds strictly below the value: a fixed-size array, no join
    arr = F.array(*[F.lit(b) for b in bounds])
    return values.withColumn("_bucket", F.aggregate(
        arr, F.lit(0), lambda acc, b: acc + F.when(F.col(value) > b, 1).otherwise(0)))


def kruskal_wallis(df: DataFrame, group: str, value: str, buckets: int | None = None) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H over all rows, with df and chi-square p-value."""
    data = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(
        F.col("g").isNotNull() & F.col("v").isNotNull())
    # one row per (value, group): the counts every later step reads, kept in memory
    counts = data.groupBy("v", "g").agg(F.count(F.lit(1)).alias("c")).persist()
    tie_counts = counts.groupBy("v").agg(F.sum("c").alias("t")).persist()
    buckets = buckets or max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ties = _value_buckets(tie_counts, "v", buckets)
    totals = ties.groupBy("_bucket").agg(F.sum("t").alias("_bt"))
    offsets = totals.select("_bucket", F.coalesce(F.sum("_bt").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"))
    within = Window.partitionBy("_bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranks = (ties.withColumn("_below", F.coalesce(F.sum("t").over(within), F.lit(0)))
             .join(F.broadcast(offsets), "_bucket")
             .select("v", "t", (F.col("_off") + F.col("_below") + (F.col("t") + 1) / 2.0)
                     .alias("midrank")))
    per_group = (counts.join(ranks, "v")
                 .groupBy("g").agg(F.sum("c").alias("n"),
                                   F.sum(F.col("c") * F.col("midrank")).alias("r")))
    stats = per_group.agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"),
                          F.sum(F.col("r") * F.col("r") / F.col("n")).alias("s")).first()
    tie_sum = ties.agg(F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t"))).first()[0] or 0.0
    counts.unpersist()
    tie_counts.unpersist()
    k, n_all, s = int(stats["k"] or 0), int(stats["N"] or 0), stats["s"]
    h = p = None
    if n_all > 1 and s is not None:
        nn = float(n_all)
        denom = 1.0 - tie_sum / (nn ** 3 - nn)
        if denom > 0:
            h = (12.0 / (nn * (nn + 1.0)) * s - 3.0 * (nn + 1.0)) / denom
            p = chi2_sf(max(h, 0.0), k - 1) if k > 1 else None
    spark = df.sparkSession
    schema = "groups long, n long, h double, df long, p_value double, significant boolean"
    return spark.createDataFrame(
        [(k, n_all, h, k - 1, p, None if p is None else bool(p < 0.05))], schema)


# -- distribution summaries ---------------------------------------------------------------
def describe_by_group(star: DataFrame, group: str = "region", value: str = "sales") -> DataFrame:
    """Count, exact mean and median (half up, 2 places) and sample standard deviation."""
    cents = (F.col(value).cast("decimal(20,2)") * 100).cast("long")
    med = exact_quantiles(star.select(group, cents.alias("_cents")), "_cents", [0.5], group)
    med = med.select(group, F.round(F.col("q0").cast("decimal(30,1)") / 100, 2)
                     .cast("decimal(16,2)").alias("median_sales"))
    agg = (star.groupBy(group)
           .agg(F.count(F.lit(1)).alias("lines"),
                exact_mean_half_up(value).alias("mean_sales"),
                F.round(F.stddev_samp(F.col(value).cast("double")), 2).alias("std_sales")))
    # both sides hold one row per group
    return agg.join(med, group, "left").select(group, "lines", "mean_sales", "median_sales",
                                                "std_sales")


def histogram_by_group(star: DataFrame, group: str = "region", value: str = "sales",
                       bins: int = 30) -> DataFrame:
    """Equal-width bins of ln(1 + value) over each group's own range, empty bins included."""
    x = star.select(F.col(group).alias("_g"), log1p_value(value).alias("x")).where(
        F.col("x").isNotNull())
    rng = x.groupBy("_g").agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    rng = rng.select("_g",
                     F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5)
                     .otherwise(F.col("lo0")).alias("lo"),
                     F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5)
                     .otherwise(F.col("hi0")).alias("hi"))
    step = (F.col("hi") - F.col("lo")) / bins

    def edge(i):
        return F.when(i >= bins, F.col("hi")).otherwise(F.col("lo") + i * step)

    raw = F.floor((F.col("x") - F.col("lo")) * (bins / (F.col("hi") - F.col("lo")))).cast("int")
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    binned = x.join(F.broadcast(rng), "_g").withColumn("_i", idx)
    binned = binned.withColumn("_i", F.when(F.col("x") < edge(F.col("_i")), F.col("_i") - 1)
                               .when((F.col("x") >= edge(F.col("_i") + 1)) & (F.col("_i") < bins - 1),
                                     F.col("_i") + 1).otherwise(F.col("_i")))
    counts = binned.groupBy("_g", "_i").agg(F.count(F.lit(1)).alias("lines"))
    grid = rng.select("_g", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_i"))
    return (grid.join(counts, ["_g", "_i"], "left")
            .select(F.col("_g").alias(group), (F.col("_i") + 1).cast("int").alias("bin"),
                    edge(F.col("_i")).alias("bin_low"), edge(F.col("_i") + 1).alias("bin_high"),
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines")))


def box_summary_by_group(star: DataFrame, group: str = "region", value: str = "sales") -> DataFrame:
    x = star.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("x")).where(
        F.col("x").isNotNull())
    q = exact_quantiles(x, "x", [0.25, 0.5, 0.75], "_g").select(
        "_g", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    # one row per group on the small side of the join
    j = x.join(F.broadcast(q), "_g")
    agg = j.groupBy("_g", "q1", "median", "q3").agg(
        F.min(F.when(F.col("x") >= F.col("_lo"), F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= F.col("_hi"), F.col("x"))).alias("whisker_high"),
        F.count_if((F.col("x") < F.col("_lo")) | (F.col("x") > F.col("_hi"))).alias("outliers"))
    return agg.select(F.col("_g").alias(group), "q1", "median", "q3", "whisker_low",
                      "whisker_high", F.col("outliers").cast("long"))


def mean_error_bands(star: DataFrame, group: str = "region", value: str = "sales") -> DataFrame:
    x = F.col(value).cast("double")
    agg = star.groupBy(group).agg(F.avg(x).alias("mean_sales"), F.stddev_samp(x).alias("_sd"))
    return agg.select(group, "mean_sales", (F.col("mean_sales") - F.col("_sd")).alias("band_low"),
                      (F.col("mean_sales") + F.col("_sd")).alias("band_high"))


def approx_quartiles(star: DataFrame, group: str = "region", value: str = "sales",
                     accuracy: int = 10000) -> DataFrame:
    """Quartiles within about 1/accuracy of the exact rank, in bounded memory per group."""
    x = F.col(value).cast("double")
    agg = star.groupBy(group).agg(F.count(x).alias("lines"),
                                  F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return agg.select(group, "lines", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))


def regional_sales_tests(star: DataFrame, n: int = 500, seed: int = 42) -> DataFrame:
    """Counts and summary per region, Shapiro-Wilk on the sample, Kruskal-Wallis across regions."""
    desc = describe_by_group(star, "region", "sales")
    norm = normality_by_region(star, n, seed).select(
        "region", F.col("n").alias("sample_n"), F.col("w").alias("shapiro_w"),
        F.col("p_value").alias("shapiro_p"), "is_normal")
    kw = kruskal_wallis(star, "region", "sales").first()
    out = desc.join(norm, "region", "left")
    return out.select(
        "region", "lines", "mean_sales", "median_sales", "std_sales", "sample_n", "shapiro_w",
        "shapiro_p", "is_normal",
        F.lit(kw["h"]).cast("double").alias("kw_h"), F.lit(kw["p_value"]).cast("double").alias("kw_p"),
        F.lit(kw["significant"]).cast("boolean").alias("kw_significant"))


def cohort_lines(star: DataFrame, max_row_id: int = 26389, months=(1, 6)) -> DataFrame:
    """Original lines only: row id at most the bound and an order month within the range."""
    return star.where((F.col("row_id") <= max_row_id)
                      & F.col("month_number").between(months[0], months[1]))
