"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Parquet tables of one run, written under the session's checkpoint folder.

    A saved table survives the loss of executors and is read with column
    pruning. Since it is never made twice, the shuffle files behind it are
    removed as soon as it is written. ``discard`` deletes a table that this
    object wrote once nothing needs it, and ``finish`` all of them but the
    result; tables behind a returned result stay, like other checkpoints.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/tables-{uuid.uuid4().hex}"
        self._numbers = itertools.count()
        self._live: set[str] = set()

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{next(self._numbers)}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        self._live.add(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved._scratch_path = path
        return saved

    def discard(self, *tables: DataFrame) -> None:
        for table in tables:
            self._delete(table._scratch_path)

    def finish(self, result: DataFrame) -> DataFrame:
        """Save ``result`` and delete every other table of this object."""
        saved = self.save(result)
        for path in self._live - {saved._scratch_path}:
            self._delete(path)
        return saved

    def _delete(self, written: str) -> None:
        self._live.discard(written)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(written)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
