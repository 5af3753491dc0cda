"""Session helpers: a tuned local session for tests and a shared scratch root.

On a cluster the session is built by the application; these helpers only read
its settings.  ``scratch_root`` returns the shared folder named by
``spark.checkpoint.dir`` and sets one only when the session has none, which is
the case in local tests.  On a cluster the setting is required, as executors
share no local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ranklake")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="ranklake-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def scratch_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under the shared checkpoint folder.

    ``ranklake.lake.root`` in the session conf, when set, is used instead of
    the checkpoint folder.
    """
    base = spark.conf.get("ranklake.lake.root", None) or checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Has ``path``, a folder that this application wrote, deleted when the application ends."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jpath)


def stash(df, name: str = "stash"):
    """Writes ``df`` as a Parquet table in the shared checkpoint folder and reads it back.

    Cuts the lineage like a reliable checkpoint, with columnar files that are
    quick to write and scan.  The folder is new for every call and is deleted
    when the application ends.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    delete_on_exit(spark, path)
    return spark.read.parquet(path)
