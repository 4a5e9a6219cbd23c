"""Session-level helpers: where durable intermediate results go, and how they land.

Intermediate results that must not be recomputed (weather lookups, mart
frames between validation and load) are cut from their lineage with a reliable
``checkpoint()`` into the folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure the context uses it.

    The setting is read from the session. A session without it may only run in
    local mode, where a folder under the system temp directory is created for
    it; on a cluster such a folder would not be shared, so an error is raised.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="skysales-checkpoints-")
        spark.conf.set(CHECKPOINT_SETTING, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def durable_root(spark: SparkSession) -> str:
    """The folder for tables, journals and stream checkpoints that later sessions continue.

    Spark keeps the checkpoints of a session in a folder of its own below the
    configured one; this folder stands beside those.
    """
    return f"{os.path.dirname(checkpoint_root(spark).rstrip('/'))}/stores"


def land(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once into the checkpoint folder and cut its lineage.

    Every later action reads the landed files, so a result that must be the
    same for all consumers (such as the chosen weather responses) is computed
    exactly once, and a lost executor does not trigger a recomputation from
    the raw inputs.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
