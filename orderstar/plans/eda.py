"""Exploratory report job: profile, correlations, top customers and dimension summaries as CSV.

Every report is small (bounded by the number of columns, pairs or dimension
values), so each is written as one CSV part file below ``<output>/<report>.csv``
replacing an earlier output of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import cleaning as C
from orderstar.operators import reports as R
from orderstar.operators import stats as S
from orderstar.sources.csv_files import write_csv


def run_eda_report(spark: SparkSession, star: DataFrame, output_dir: str) -> DataFrame:
    """Write the reports and return (report, row_count) for each file written.

    The star is not cached: it is a stored columnar table, so each report scans
    only the columns it needs, which costs less than holding every column of
    every line in executor memory or on local disk.
    """
    pairs = S.correlation_pairs(star).cache()
    summary = R.summary_by_dimension(star).cache()
    reports = {
        "null_profile": C.null_profile(star),
        "correlation_pairs": pairs,
        "correlation_extremes": S.correlation_extremes(pairs),
        "top_customers": R.top_customers(star),
    }
    for d in R.SUMMARY_DIMENSIONS:
        reports[f"summary_{d}"] = summary.where(F.col("dimension") == d).drop("dimension")
    counts = []
    for name, df in reports.items():
        df = df.cache()
        write_csv(df, f"{output_dir.rstrip('/')}/{name}.csv", single_file=True)
        counts.append((name, df.count()))
        df.unpersist()
    pairs.unpersist()
    summary.unpersist()
    return spark.createDataFrame(counts, "report string, row_count long")
