"""The warehouse store: one Parquet table per folder below a root path.

Tables are insert-only. :meth:`Warehouse.insert_if_absent` is the one write
path for dimensions and the fact: an anti join against the stored keys, then
an append, so replaying a load adds nothing. Writes go through Spark's commit
protocol, so a failed task or job leaves no partial table files behind.
Optionally the tables are registered as external tables of a Spark database,
so they can be queried with SQL.

A table that is replaced as a whole gets a new folder below ``_versions``, which counts once its
write is complete. Readers take the newest one, and a result that still reads an earlier version
stays valid. Old versions can be deleted by hand when no job reads them any more.

The fact and the wide table are stored by order year. Spark cuts what a load adds into files of
similar size, whatever the number of tasks: small years get one file, large ones several.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar import schemas

# Tables are read far more often than written: smaller files are worth a little more work.
COMPRESSION = "zstd"

# The size of row groups in working results that later steps sort with more columns.
ROW_GROUP_BYTES = 8 * 2 ** 20

# Row ids that share a folder of the table of loaded ids.
IDS_PER_FOLDER = 100_000_000


def id_folder(row_id: str = "row_id") -> Column:
    """The folder of the table of loaded ids that a row id belongs to."""
    return F.floor(F.col(row_id) / IDS_PER_FOLDER).cast("long")


# Tables stored partitioned: the partition column, its value, and the order inside a file.
PARTITIONS = {
    "star_wide": ("year", lambda: F.col("year"), ["region"]),
    "fact_orders": ("order_year", lambda: F.floor(F.col("order_date_id") / 10000).cast("int"), ["row_id"]),
    "loaded_ids": ("id_folder", id_folder, ["row_id"]),
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, database: str | None = None,
                 extends: dict[str, "Warehouse"] | None = None):
        """``extends`` names tables that begin with the rows of another warehouse."""
        self.spark = spark
        self.extends = extends or {}
        self.root = root.rstrip("/")
        self.database = database

    # -- paths and reads ---------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def location(self, name: str) -> str:
        """Where the table's rows are: its newest complete version, if it was ever replaced."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_versions/{name}")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [f.getPath().getParent().toString() for f in fs.globStatus(
            jvm.org.apache.hadoop.fs.Path(folder, "*/_SUCCESS")) or []]
        return max(found, default=self.path(name))

    def exists(self, name: str) -> bool:
        """Whether a write of the table was ever completed; a failed first write doesn't count."""
        return path_exists(self.spark, f"{self.location(name)}/_SUCCESS")

    def schema_of(self, name: str):
        known = {**schemas.WAREHOUSE, "staging": schemas.STAGED_BATCH,
                 "load_rejects": schemas.REJECTS, "increment_rejects": schemas.INCREMENT_REJECTS,
                 "load_audit": schemas.LOAD_AUDIT, "loaded_ids": schemas.LOADED_IDS}
        return known.get(name)

    def read(self, name: str) -> DataFrame:
        if name not in self.extends or self.location(name) != self.path(name):
            return self.added(name)
        return self.extends[name].read(name).unionByName(self.added(name))

    def added(self, name: str) -> DataFrame:
        """The rows stored here, without those of a warehouse that this one extends.

        Once such a table is replaced here, all of its rows are stored here.
        """
        schema = self.schema_of(name)
        if schema is None and name in self.extends:
            schema = self.extends[name].read(name).schema
        if schema is None:
            return self.spark.read.parquet(self.location(name))
        # Partition columns that the schema doesn't declare only arrange the files.
        return self.spark.read.schema(schema).parquet(self.location(name)).select(schema.fieldNames())

    def read_or_empty(self, name: str, schema=None) -> DataFrame:
        if self.exists(name):
            return self.read(name)
        schema = schema or self.schema_of(name)
        return self.spark.createDataFrame([], schema)

    def stats(self, name: str, key: str | None = None) -> tuple[int, int]:
        """(row count, maximum of ``key`` or 0) in one aggregate; (0, 0) when absent."""
        if not self.exists(name):
            return 0, 0
        aggs = [F.count(F.lit(1))]
        aggs.append(F.coalesce(F.max(key), F.lit(0)) if key else F.lit(0))
        row = self.read(name).agg(*aggs).first()
        return int(row[0]), int(row[1])

    def count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0

    # -- creation ---------------------------------------------------------------------
    def create_table(self, name: str, schema) -> bool:
        """Create an empty table with its declared schema; an existing table is left alone."""
        if self.exists(name):
            return False
        self.spark.createDataFrame([], schema).write.mode("append").parquet(self.path(name))
        return True

    def create(self, tables=None, parallel: int = 8) -> list[str]:
        """Create every absent warehouse table; returns the created names.

        Tables are independent, so their (small) creation jobs run concurrently.
        """
        names = list(tables or schemas.WAREHOUSE_TABLES)
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            made = list(pool.map(lambda n: self.create_table(n, schemas.WAREHOUSE[n]), names))
        self.register()
        return [n for n, m in zip(names, made) if m]

    def register(self, tables=None):
        """Expose the tables as external tables of ``self.database`` (when one is named)."""
        if not self.database:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        for name in tables or schemas.WAREHOUSE_TABLES:
            if self.exists(name):
                columns = [f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}"
                           for f in schemas.WAREHOUSE[name].fields]
                by = PARTITIONS[name][0] if name in PARTITIONS else None
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS `{self.database}`.`{name}` "
                    f"({', '.join(columns + [f'`{by}` int'] * bool(by))}) USING parquet "
                    + f"PARTITIONED BY (`{by}`) " * bool(by) + f"LOCATION '{self.location(name)}'")
                if by:
                    self.spark.sql(f"MSCK REPAIR TABLE `{self.database}`.`{name}`")

    # -- writes -----------------------------------------------------------------------
    def append(self, name: str, df: DataFrame, arranged: bool = False) -> None:
        """Add rows; ``arranged`` ones lie together by the table's partitions and needn't move."""
        self._write(name, df, self.location(name), arranged)

    def _write(self, name: str, df: DataFrame, path: str, arranged: bool = False) -> None:
        schema = self.schema_of(name)
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if name not in PARTITIONS:
            df.write.mode("append").parquet(path, compression=COMPRESSION)
            return
        column, value, order = PARTITIONS[name]
        df = df.withColumn(column, value())
        df = df if arranged else df.hint("rebalance", column)
        (df.sortWithinPartitions(column, *order)
         .write.mode("append").partitionBy(column).parquet(path, compression=COMPRESSION))

    def replace(self, name: str, df: DataFrame, arranged: bool = False) -> str:
        """Store ``df`` as all of the table's rows, in a new version; returns its folder.

        ``df`` may read the table itself. Until the write is complete, the old rows are the table's.
        ``arranged``: see :meth:`append`.
        """
        last = self.location(name).removeprefix(self.path(name)).rsplit("/", 1)[-1][:8]
        path = f"{self.root}/_versions/{name}/{int(last or 0) + 1:08d}-{uuid.uuid4().hex}"
        self._write(name, df, path, arranged)
        return path

    def truncate(self, name: str) -> None:
        """Empty a table and keep its schema."""
        self.replace(name, self.spark.createDataFrame([], self.schema_of(name)))

    def insert_if_absent(self, name: str, rows: DataFrame, keys: list[str],
                         count: bool = True, check: bool = True, arranged: bool = False) -> int | None:
        """Append rows whose key is not stored yet; returns the number appended.

        ``rows`` must already be unique on ``keys``; null is a key like any other. The
        stored keys that the rows hit are found with a semi join in which the
        stored table is the streamed side, so a small batch is broadcast against a
        large table instead of shuffling it; the remaining rows are then appended.
        The stored table is listed when the plan is built, so the append never
        reads its own output; the count comes from the stored table before and
        after, never from re-running the lazy plan. ``check=False`` skips the key
        lookup when the caller already knows none of the keys is stored. ``arranged``: see
        :meth:`append`.
        """
        before = self.count(name) if count else 0
        if check and self.exists(name) and not self.read(name).isEmpty():
            stored = self.read(name).select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
            same = reduce(and_, [F.col(f"_stored_{k}").eqNullSafe(F.col(k)) for k in keys])
            hits = stored.join(rows.select(*keys), same, "left_semi")
            rows, arranged = rows.join(hits, same, "left_anti"), False
        self.append(name, rows, arranged)
        return self.count(name) - before if count else None

    def extended_at(self, root: str, tables=None, parallel: int = 8) -> "Warehouse":
        """A warehouse that starts with this one's tables and stores below ``root`` only what
        is added to them. This one must not change afterwards."""
        names = [n for n in (tables or (schemas.WAREHOUSE_TABLES + ["load_rejects", "star_wide", "loaded_ids"]))
                 if self.exists(n)]
        other = Warehouse(self.spark, root, self.database, {n: self for n in names})
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            list(pool.map(lambda n: other.exists(n) or other.append(n, self.read(n).limit(0)), names))
        return other

    def loaded_ids(self, ids: DataFrame) -> DataFrame:
        """The distinct ``row_id`` of ``ids`` that the fact has; only their folders are opened."""
        ids = ids.select("row_id").where(F.col("row_id").isNotNull()).distinct()
        if not self.exists("loaded_ids"):
            return ids.join(self.read("fact_orders"), "row_id", "left_semi")
        # A row for each folder of ids: few, however many ids there are.
        folders = [row[0] for row in ids.select(id_folder()).distinct().collect()]
        return self.read("loaded_ids").where(F.col("id_folder").isin(folders)).select("row_id").join(
            ids, "row_id", "left_semi")

    def materialize(self, name: str, df: DataFrame, like: str | None = None) -> DataFrame:
        """Write a working result below ``_work`` and read it back, cutting its lineage.

        Parquet keeps it columnar, so later passes read only the columns they use. With ``like``
        the rows are arranged by the partitions of that table, in small row groups: one task reads
        at least a whole row group, so these let many tasks share a file.
        """
        path = f"{self.root}/_work/{name}-{uuid.uuid4().hex}"
        if like is None:
            df.write.parquet(path, compression=COMPRESSION)
        else:
            column, value, _ = PARTITIONS[like]
            (df.withColumn(column, value()).hint("rebalance", column).write.partitionBy(column)
             .option("parquet.block.size", ROW_GROUP_BYTES).parquet(path, compression=COMPRESSION))
        return self.spark.read.parquet(path)
