"""Session helpers: a local session for tests and tools, and the shared
folder used for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "courtside") -> SparkSession:
    """A local session with AQE on, UTC time and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    ``spark.checkpoint.dir`` names it; else the folder already registered
    with the Spark context is used. Where neither is set, a local session
    gets a fresh folder of its own; on a cluster that would not be shared,
    so an error asks for the setting.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="courtside-ckpt-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def in_fixed_order(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt and sorted by ``keys``, so that a fit that draws rows by their place draws the same ones again."""
    return df.repartition(df.count() // 100_000 + 1, *keys).sortWithinPartitions(*keys)


def side_by_side(work: Callable, items: Iterable, at_once: int = 4) -> list:
    """``work`` of every item, in order, ``at_once`` at a time: small jobs of separate fits share the cluster."""
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(inheritable_thread_target(work), items))


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` once as Parquet in the shared folder and read it back.

    Used before a result is scanned by several jobs (model fits, repeated
    passes): later scans read only the columns they need, and a lost
    executor costs a re-read rather than a recomputation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
