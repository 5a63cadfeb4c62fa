"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "tallyspark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with AQE on, the UI off and UTC time, for local runs and tests.

    On a cluster, create the session with the cluster's own settings instead; nothing in the
    library depends on the values chosen here.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``, if any.

    If the setting is present but the SparkContext has no checkpoint folder yet, the context is
    pointed at it so ``DataFrame.checkpoint()`` writes there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; fails clearly when the session names none.

    Only a session that runs in this process alone (master ``local[...]``) gets a temporary folder instead.
    """
    folder = checkpoint_dir(spark)
    if not folder and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-checkpoints-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage "
            "(HDFS, S3, a shared mount) that every executor can reach")
    return folder


def fresh_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for a job's output, below the shared checkpoint folder."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def fix_rows(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once so later branches of a plan all see the same rows.

    Uses a reliable checkpoint in ``spark.checkpoint.dir`` when the session names one; the
    lineage is cut and a lost executor cannot change the rows. Without that setting the rows are
    persisted to memory and disk instead, which is safe for callers whose rows are a pure
    function of the input (every caller in this library sorts on a total order before this).
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def store_rows(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`fix_rows`, for large tables whose partitions do not matter: kept as Parquet.

    Columns with many repeated values take a fraction of the disk that a checkpoint takes.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        return fix_rows(df)
    folder = fresh_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
