"""Derived order batches: new one-line orders, one pipe-delimited file per period.

Ids continue from the fact's high-water marks. Places are drawn only from
regions that have a manager, and segment, priority and ship mode from the
order files' own vocabularies, so every derived line loads without reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import derive as G
from orderstar.operators.reports import high_water_marks
from orderstar.sources.csv_files import write_one_file
from orderstar.sources.warehouse import Warehouse


def run_derive_batches(spark: SparkSession, wh: Warehouse, managers: DataFrame, output_dir: str,
                       periods=G.DEFAULT_PERIODS, lines_per_period: int = 300,
                       seed: int = 42) -> DataFrame:
    """Derive the lines and write each period's as ``<output_dir>/increment_<period>.csv``.

    The files must not exist yet; the incremental stream can load them as they are.
    """
    marks = high_water_marks(wh.read("fact_orders")).first()
    regions = managers.select(F.col("region").alias("_r")).distinct()
    places = wh.read("dim_geography")
    places = places.join(regions, places["region"] == regions["_r"], "left_semi")
    derived = G.derive_orders(spark, wh.read("dim_customers"), wh.read("dim_product"), places,
                              int(marks["max_row_id"]), int(marks["max_order_id"]), periods,
                              lines_per_period, seed)
    derived = derived.checkpoint(eager=True)
    for i, (start, end) in enumerate(periods, start=1):
        name = f"increment_{start:%Y_%m}_{end:%m}"
        batch = derived.where(F.col("period") == i).orderBy("row_id")
        write_one_file(G.with_header_names(batch), f"{output_dir.rstrip('/')}/{name}.csv")
    return derived
