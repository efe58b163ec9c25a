"""Session helpers: a local session for tools and tests, and the shared work folder.

Jobs that cut lineage or keep warehouse state write below the folder the
cluster names in ``spark.checkpoint.dir``. The library never invents a
machine-local folder: on a cluster that setting must point at shared storage.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(app_name: str = "orderstar", cores: int | str = "*",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with adaptive execution and UTC time."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The session's SparkContext checkpoint folder wins when set; otherwise the
    configuration key is read. When neither is set, a folder below the session's
    ``spark.sql.warehouse.dir`` (where Spark keeps managed tables, shared storage
    on a cluster) is used. No machine-local temporary folder is ever chosen here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example with SparkContext.setCheckpointDir)")
        configured = warehouse.rstrip("/") + "/_orderstar_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set.

    Meant for tests and local tools; cluster jobs configure the setting.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        os.makedirs(fallback, exist_ok=True)
        sc.setCheckpointDir(fallback)
    return checkpoint_root(spark)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run the block with another value of a session setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def work_folder(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """A folder below the checkpoint root, private to one input folder and purpose."""
    where = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    digest = hashlib.sha1(where.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/orderstar/{digest}/{purpose}"
