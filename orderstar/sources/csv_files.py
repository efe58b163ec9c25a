"""Delimited text files: order files in, reports and exports out.

Order files are UTF-8 with a header. Columns bind by header name: every field is
read as text and cast to its declared type by name, because a schema given to
the CSV reader would bind by position and the two order-file layouts differ in
column order. Text survives exactly: quotes inside a field are doubled, line
breaks and outer white space are kept, and empty text is quoted while null is not.
A file is read by one task, because a quoted field may hold a line break; large
tables are therefore written, and best delivered, as folders of part files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header text of each order-file column -> snake_case name used in the library.
HEADER_NAMES = {
    "Row ID": "row_id", "Order Priority": "order_priority", "Discount": "discount",
    "Unit Price": "unit_price", "Shipping Cost": "shipping_cost", "Customer ID": "customer_id",
    "Customer Name": "customer_name", "Ship Mode": "ship_mode",
    "Customer Segment": "customer_segment", "Product Category": "product_category",
    "Product Sub-Category": "product_sub_category", "Product Container": "product_container",
    "Product Name": "product_name", "Product Base Margin": "product_base_margin",
    "Country": "country", "Region": "region", "State or Province": "state_or_province",
    "City": "city", "Postal Code": "postal_code", "Order Date": "order_date",
    "Ship Date": "ship_date", "Profit": "profit",
    "Quantity ordered new": "quantity_ordered_new", "Sales": "sales", "Order ID": "order_id",
    "Segment": "segment", "Quantity": "quantity", "is_returned": "is_returned",
    "Status": "status", "Manager": "manager", "Line Number": "line_number",
}

# How a quoted empty field reaches the reader below, which turns it into empty text.
# Control characters keep it apart from any text of an order file.
EMPTY_TEXT = "\u0001empty\u0001"


def read_delimited(spark: SparkSession, path: str | list[str], schema, sep: str = "|",
                   required: list[str] | None = None) -> DataFrame:
    """Read header-bound delimited text and cast each declared column by name.

    Unquoted empty fields are null, quoted ones are empty text. A ``required`` column that the
    header lacks stops the job with its name; other absent columns are null,
    and extra file columns are dropped.
    """
    raw = (spark.read.option("header", True).option("sep", sep).option("escape", '"')
           .option("quote", '"').option("multiLine", True).option("nullValue", "")
           .option("emptyValue", EMPTY_TEXT).option("enforceSchema", False).csv(path))
    held = {HEADER_NAMES.get(c.strip(), c.strip()): c for c in raw.columns}
    missing = [c for c in required or [] if c not in held]
    if missing:
        raise ValueError(f"{path} lacks required column(s): {', '.join(missing)}")

    def column(field):
        if field.name not in held:
            return F.lit(None)
        text = F.col(f"`{held[field.name]}`")
        return F.when(text == EMPTY_TEXT, "").otherwise(text)
    return raw.select(*[column(f).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False,
              compression: str = "none") -> None:
    """Write UTF-8 delimited text with a header, replacing an earlier output at ``path``.

    ``single_file`` writes one part file; use it only for results of bounded size.
    With ``compression`` "gzip" the part files are ``.csv.gz``, a fraction of the size.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("sep", sep)
     .option("escape", '"').option("quoteAll", False).option("encoding", "UTF-8")
     .option("compression", compression)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_one_file(df: DataFrame, path: str, sep: str = "|") -> None:
    """Write rows of bounded size as the single new file ``path``; an existing one is an error.

    Spark writes a folder, so its one part file is moved out of it.
    """
    spark = df.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target, folder = hadoop.Path(path), hadoop.Path(f"{path}.parts-{uuid.uuid4().hex}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        raise FileExistsError(path)
    write_csv(df, folder.toString(), sep, single_file=True)
    part = fs.globStatus(hadoop.Path(folder, "part-*"))[0].getPath()
    if not fs.rename(part, target):
        raise OSError(f"could not move {part.toString()} to {path}")
    fs.delete(folder, True)


def write_many(tables: dict[str, DataFrame], folder: str, sep: str = ",") -> list[str]:
    """Write each named table to ``<folder>/<name>.csv``; returns the paths written."""
    paths = []
    for name, df in tables.items():
        p = f"{folder.rstrip('/')}/{name}.csv"
        write_csv(df, p, sep)
        paths.append(p)
    return paths
