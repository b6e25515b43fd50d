"""Session helpers.

Jobs cut lineage with ``DataFrame.checkpoint()``, which writes to the folder
the cluster names in ``spark.checkpoint.dir`` (a shared file system on a
cluster).  Output folders of jobs that are not given one are made under that
folder too, each with a fresh name.  A session without a checkpoint folder
still runs every job: frames are then persisted instead of checkpointed and
outputs go under the SQL warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def has_checkpoint_dir(spark: SparkSession) -> bool:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is not None:
        return True
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return True
    return False


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later reads.

    Checkpointed (lineage cut, survives lost executors) when the session has a
    checkpoint folder, else persisted in memory and on disk.
    """
    if has_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is not None:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach)")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder (or, without
    one, under the SQL warehouse folder)."""
    if has_checkpoint_dir(spark):
        root = checkpoint_root(spark)
    else:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "palate", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
