"""Stored tables that change together.

Each table is a list of Parquet folders, kept by part (such as a month) where
that helps. A change writes new folders beside the old ones and ends with one
small file that lists the folders of every table. Readers follow the newest such
file, so they see all tables as they were before a change or after it, and a
change that stops half-way is never seen. Folders of earlier states are left in
place for whoever still reads them; ``unused_folders`` lists them for a clean-up.
"""

from __future__ import annotations

import json
import uuid
from copy import deepcopy
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

WHOLE = ""
PART_COLUMN = "_part"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_FILES = 100


class TableSet:
    """The tables below one folder that every executor can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._states = f"{root}/_states"
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _children(self, path: str) -> list[str]:
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(path))] if self._fs.exists(self._path(path)) else []

    def state(self) -> dict[str, Any]:
        """The newest complete state: its number, tables and notes."""
        for name in sorted((n for n in self._children(self._states) if n.endswith(".json")), reverse=True):
            try:
                return json.loads(self.spark.read.text(f"{self._states}/{name}", wholetext=True).first()[0])
            except (TypeError, ValueError):  # its writer stopped before the file was whole
                continue
        return {"number": 0, "tables": {}, "notes": {}}

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame | None:
        """A table as it is now, or some parts of it; None if there is no such table."""
        return self._read(self.state(), name, parts)

    def _read(self, state: dict, name: str, parts: list[str] | None) -> DataFrame | None:
        table = state["tables"].get(name)
        if table is None:
            return None
        schema = StructType.fromJson(table["schema"])
        folders = [f for part, folders in table["parts"].items() if parts is None or part in parts for f in folders]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def change(self) -> Change:
        return Change(self)

    def unused_folders(self) -> list[str]:
        """Folders below the root that the newest state doesn't use."""
        used = {f for table in self.state()["tables"].values() for folders in table["parts"].values() for f in folders}
        written = [f"{self.root}/{name}/{folder}" for name in self._children(self.root) if name != "_states" for folder in self._children(f"{self.root}/{name}")]
        return [folder for folder in written if not any(f == folder or f.startswith(f"{folder}/") for f in used)]


class Change:
    """New contents for some tables of a set. Nothing of it is visible before ``publish``."""

    def __init__(self, tables: TableSet):
        self.tables = tables
        self.state = deepcopy(tables.state())

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame | None:
        """A table as it will be."""
        return self.tables._read(self.state, name, parts)

    def read_newest(self, name: str, parts: list[str]) -> DataFrame | None:
        """What was written last to each of ``parts``."""
        table = self.state["tables"][name]
        newest = {"tables": {name: table | {"parts": {p: table["parts"][p][-1:] for p in parts}}}}
        return self.tables._read(newest, name, None)

    def _table(self, name: str, rows: DataFrame) -> dict:
        return self.state["tables"].setdefault(name, {"schema": rows.schema.jsonValue(), "parts": {}})

    def _new_folder(self, name: str) -> str:
        return f"{self.tables.root}/{name}/{uuid.uuid4().hex}"

    def replace(self, name: str, rows: DataFrame) -> None:
        folder = self._new_folder(name)
        rows.write.parquet(folder)
        self.state["tables"][name] = {"schema": rows.schema.jsonValue(), "parts": {WHOLE: [folder]}}

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a table that has no parts, leaving its folders as they are."""
        folder = self._new_folder(name)
        rows.write.parquet(folder)
        self._table(name, rows)["parts"].setdefault(WHOLE, []).append(folder)

    def adopt(self, name: str, rows: DataFrame, folder: str) -> None:
        """Begin a table with files that lie elsewhere, without copying them."""
        self.state["tables"][name] = {"schema": rows.schema.jsonValue(), "parts": {WHOLE: [folder]}}

    def replace_parts(self, name: str, rows: DataFrame, part: Column, parts: list[str] | None = None, gather: bool = True) -> list[str]:
        """Replace ``parts`` of a table (None: all) by ``rows``, dealt by ``part``; rows of other parts join what those hold.

        Returns the parts that ``rows`` has. ``gather`` brings the rows of a part
        together, for few files; leave it out where there are few parts anyway.
        """
        folder = self._new_folder(name)
        dealt = rows.withColumn(PART_COLUMN, part)
        conf = self.tables.spark.conf
        before = conf.get(OPEN_FILES)
        conf.set(OPEN_FILES, MOST_OPEN_FILES)  # a task with few parts needn't sort its rows by part
        try:
            (dealt.hint("rebalance", PART_COLUMN) if gather else dealt).write.partitionBy(PART_COLUMN).parquet(folder)
        finally:
            conf.set(OPEN_FILES, before)
        table, begin = self._table(name, rows), f"{PART_COLUMN}="
        table["parts"] = {p: f for p, f in table["parts"].items() if parts is not None and p not in parts}
        written = [child.removeprefix(begin) for child in self.tables._children(folder) if child.startswith(begin)]
        for p in written:
            table["parts"][p] = [*table["parts"].get(p, []), f"{folder}/{begin}{p}"]
        return sorted(written)

    def note(self, name: str, value: Any) -> None:
        """Keep a small value with the tables, changed together with them."""
        self.state["notes"][name] = value

    def publish(self) -> None:
        """Make the change visible. Fails if another change was published since this one began."""
        self.state["number"] += 1
        name = f"{self.tables._states}/{self.state['number']:012d}"
        while self.tables._fs.exists(self.tables._path(f"{name}.json")):
            if self.tables.state()["number"] >= self.state["number"]:
                raise RuntimeError(f"another change of {self.tables.root} was published first")
            name += "-again"
        out = self.tables._fs.create(self.tables._path(f"{name}.json"), False)
        out.write(bytearray(json.dumps(self.state).encode()))
        out.close()
