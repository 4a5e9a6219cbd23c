"""Read the landed input tables of one folder with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``.

    Declaring the schema keeps column pruning and filter pushdown at the scan
    and fixes the output types whatever the writer of the files inferred.
    """
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(os.path.join(folder, f"{name}.parquet"))


@dataclass
class SalesInputs:
    """The raw inputs of the sales mart, read lazily from one folder."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def version(self) -> str:
        """A text that changes when the landed lines, customers, weather or overrides do: their files' number, size and time."""
        parts = []
        for name in ("purchase_lines", "customer_feed", "weather_responses", "city_overrides"):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, f"{name}.parquet"))
            fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
            files = fs.getContentSummary(path)
            parts.append(f"{name}:{files.getFileCount()}:{files.getLength()}:{fs.getFileStatus(path).getModificationTime()}")
        return " ".join(parts)

    @property
    def purchase_lines(self) -> DataFrame:
        return self._get("purchase_lines")

    @property
    def csv_landing(self) -> DataFrame:
        return self._get("csv_landing")

    @property
    def customer_feed(self) -> DataFrame:
        return self._get("customer_feed")

    @property
    def weather_responses(self) -> DataFrame:
        return self._get("weather_responses")

    @property
    def city_overrides(self) -> DataFrame:
        return self._get("city_overrides")

    @property
    def mart_columns(self) -> DataFrame:
        return self._get("mart_columns")
