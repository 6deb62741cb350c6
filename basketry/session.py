"""Session helpers: a local session for development and the shared stage folder."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_RUN_ID = uuid.uuid4().hex[:12]
#: Removes the shuffle files of a query as soon as it has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders of the stage tables that this process has written and not discarded.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def local_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """Build (or reuse) a local session configured the way the jobs expect.

    On a cluster, create the session with the cluster's own settings instead; the
    jobs only need ``spark.checkpoint.dir`` to name a shared folder.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("basketry")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names for checkpoints.

    Read from the SparkContext checkpoint directory or ``spark.checkpoint.dir``;
    when neither is set, a folder below the SQL warehouse is used. Jobs write
    intermediate tables below it so that lineage is cut with data every executor
    can read.
    """
    sc = spark.sparkContext
    path = None
    try:
        path = sc.getCheckpointDir()
    except Exception:
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir() or path
    if not path and required:
        # No checkpoint folder named: fall back to a folder below the SQL warehouse,
        # which a cluster keeps on shared storage.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
        sc.setCheckpointDir(f"{warehouse}/_basketry_checkpoints")
        path = sc.getCheckpointDir()
    return path


def stage_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for this process's intermediate tables below the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/basketry-{_RUN_ID}/{name}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new stage folder and read it back.

    Cuts the lineage with files that every executor can read, and keeps column
    pruning and filter pushdown for the readers. The shuffle files behind ``df`` are
    given up as soon as the table is written.
    """
    spark = df.sparkSession
    path = f"{stage_folder(spark, name)}-{uuid.uuid4().hex[:12]}"
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``written`` returned and that nothing reads any more."""
    for table in tables:
        sc = table.sparkSession.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
