"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins at
# run time (broadcasting a side only once its measured size is under the
# threshold), splits skewed join partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app_name: str = "tastemap", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the recommended settings, for tests and trials."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of its
    own, which is then registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="tastemap-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_parent(path: str) -> None:
    if is_local_path(path):
        os.makedirs(os.path.dirname(local_path(path)) or ".", exist_ok=True)


def stage_table(df: DataFrame, name: str, folders: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and return a reader of it.

    Used for a table that later steps read several times in differently
    pruned forms (which would each recompute it) and to cut the lineage so a
    lost executor recomputes from the written copy. Each value of the columns
    ``folders`` gets a folder of its own, so that it can be read alone.
    """
    path = work_path(df.sparkSession, name)
    df.write.mode("errorifexists").partitionBy(*folders).parquet(path)
    # An empty table has no folder, and so no file to take the columns from.
    reader = df.sparkSession.read.schema(df.schema) if folders else df.sparkSession.read
    return reader.parquet(path)
