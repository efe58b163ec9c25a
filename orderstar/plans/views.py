"""Named views over staged lines, for SQL users of the warehouse.

* ``connect_all_regions``: the staged order lines (the regions are already unioned);
* ``orders_with_returns_and_users``: each line with its return status and regional manager;
* ``view_customer_summary``: rounded profit, sales and discount-rate totals per customer.

Views are session-scoped and lazy: each is a plan over the stored tables, so
queries against them get the same pruning and pushdown as the DataFrame calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstar import schemas
from orderstar.operators import reports as R
from orderstar.sources.warehouse import Warehouse


def register_views(spark: SparkSession, wh: Warehouse, returns: DataFrame,
                   managers: DataFrame, staged: DataFrame | None = None) -> list[str]:
    """Create or replace the three views; ``staged`` defaults to the warehouse's staging."""
    lines = staged if staged is not None else wh.read("staging").select(*schemas.STAGING_COLUMNS)
    views = {
        "connect_all_regions": lines,
        "orders_with_returns_and_users": R.orders_with_returns_managers(lines, returns, managers),
        "view_customer_summary": R.customer_summary(lines).orderBy(
            "total_sales", ascending=False),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
