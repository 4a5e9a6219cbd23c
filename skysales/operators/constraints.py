"""Declared table rules (keys, not-null, widths, references) checked as Spark jobs.

Spark's file-based tables do not enforce primary keys, NOT NULL or foreign
keys, so the mart's declared layout is checked here. Each check reads a frame
once: all null and width checks of a table are one aggregate, key clashes one
grouped count, references one anti-join per referencing column.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .joins import broadcast_if_small


@dataclass(frozen=True)
class ColumnRule:
    table_name: str
    load_order: int
    position: int
    column_name: str
    data_type: str
    max_length: int | None
    not_null: bool
    primary_key: bool
    references_column: str | None

    @property
    def referenced(self) -> tuple[str, str] | None:
        if not self.references_column:
            return None
        table, column = self.references_column.split(".", 1)
        return table, column


@dataclass(frozen=True)
class Layout:
    """The declared columns of all mart tables, in load order and position."""

    rules: tuple[ColumnRule, ...]

    @classmethod
    def from_frame(cls, mart_columns: DataFrame) -> Layout:
        """Read the layout table. It is a short, fixed description of the mart (tens of rows)."""
        rows = mart_columns.dropDuplicates(["table_name", "column_name"]).collect()
        rules = sorted(
            (
                ColumnRule(
                    r["table_name"],
                    r["load_order"],
                    r["position"],
                    r["column_name"],
                    r["data_type"],
                    r["max_length"],
                    bool(r["not_null"]),
                    bool(r["primary_key"]),
                    r["references_column"],
                )
                for r in rows
            ),
            key=lambda c: (c.load_order, c.position),
        )
        return cls(tuple(rules))

    def tables(self) -> list[str]:
        return list(dict.fromkeys(r.table_name for r in self.rules))

    def columns(self, table: str) -> list[ColumnRule]:
        return [r for r in self.rules if r.table_name == table]

    def load_order(self, table: str) -> int:
        return self.columns(table)[0].load_order

    def primary_key(self, table: str) -> list[str]:
        return [r.column_name for r in self.columns(table) if r.primary_key]

    def parents(self, table: str) -> list[str]:
        return [r.referenced[0] for r in self.columns(table) if r.referenced]

    def spark_schema(self, table: str) -> T.StructType:
        return T.StructType(
            [T.StructField(r.column_name, SPARK_TYPES[r.data_type], not r.not_null) for r in self.columns(table)]
        )


# Declared column types and the Spark types that hold them without loss.
SPARK_TYPES = {"INT": T.LongType(), "FLOAT": T.DoubleType(), "VARCHAR": T.StringType(), "DATE": T.DateType()}
SPARK_TYPE_NAMES = {"INT": "BIGINT", "FLOAT": "DOUBLE", "VARCHAR": "STRING", "DATE": "DATE"}


def layout_description(mart_columns: DataFrame) -> DataFrame:
    """One row per declared column: table, position, name, Spark type, width, nullability."""
    mapping = F.create_map(*[x for k, v in SPARK_TYPE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return mart_columns.dropDuplicates(["table_name", "column_name"]).select(
        "table_name",
        "position",
        "column_name",
        mapping[F.col("data_type")].alias("spark_type"),
        "max_length",
        (~F.col("not_null")).alias("nullable"),
    )


def _key_text(cols: list[str]) -> Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols]) if len(cols) > 1 else F.col(cols[0]).cast("string")


def duplicate_keys(frames: Mapping[str, DataFrame], layout: Layout) -> DataFrame:
    """Primary key values held by more than one row: (table_name, key_value, copies)."""
    parts = []
    for table in layout.tables():
        pk = layout.primary_key(table)
        if not pk or table not in frames:
            continue
        parts.append(
            frames[table]
            .groupBy(*pk)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), _key_text(pk).alias("key_value"), "copies")
        )
    return _union(parts, "table_name string, key_value string, copies bigint")


def column_checks(frames: Mapping[str, DataFrame], layout: Layout) -> DataFrame:
    """Null and width counts of every declared column, one aggregate per table.

    Returns (table_name, column_name, null_rows, overlong_rows, longest).
    Length counts characters as stored, without trimming.
    """
    parts = []
    for table in layout.tables():
        if table not in frames:
            continue
        rules = layout.columns(table)
        aggs = []
        for r in rules:
            c = F.col(r.column_name)
            aggs.append(F.count_if(c.isNull()).alias(f"n#{r.column_name}"))
            if r.data_type == "VARCHAR":
                aggs.append(F.count_if(F.length(c) > F.lit(r.max_length)).alias(f"o#{r.column_name}"))
                aggs.append(F.max(F.length(c)).alias(f"l#{r.column_name}"))
        one = frames[table].agg(*aggs)
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(r.column_name).alias("column_name"),
                        F.col(f"`n#{r.column_name}`").alias("null_rows"),
                        (F.col(f"`o#{r.column_name}`") if r.data_type == "VARCHAR" else F.lit(None).cast("bigint")).alias(
                            "overlong_rows"
                        ),
                        (F.col(f"`l#{r.column_name}`") if r.data_type == "VARCHAR" else F.lit(None).cast("int")).alias("longest"),
                    )
                    for r in rules
                ]
            )
        )
        parts.append(one.select(F.lit(table).alias("table_name"), stacked.alias("c")).select("table_name", "c.*"))
    return _union(parts, "table_name string, column_name string, null_rows bigint, overlong_rows bigint, longest int")


def missing_required(frames: Mapping[str, DataFrame], layout: Layout, checks: DataFrame | None = None) -> DataFrame:
    """Null counts of every NOT NULL column, zero counts included."""
    checks = column_checks(frames, layout) if checks is None else checks
    required = _rules_frame(checks.sparkSession, [r for r in layout.rules if r.not_null])
    return required.join(checks, ["table_name", "column_name"]).select("table_name", "column_name", "null_rows")


def overlong_text(frames: Mapping[str, DataFrame], layout: Layout, checks: DataFrame | None = None) -> DataFrame:
    """Values longer than the declared width, per VARCHAR column, zero counts included."""
    checks = column_checks(frames, layout) if checks is None else checks
    varchar = _rules_frame(checks.sparkSession, [r for r in layout.rules if r.data_type == "VARCHAR"])
    return varchar.join(checks, ["table_name", "column_name"]).select(
        "table_name", "column_name", "max_length", "overlong_rows", "longest"
    )


def orphan_rows(frames: Mapping[str, DataFrame], layout: Layout) -> DataFrame:
    """Rows whose non-null reference value is absent from the referenced column, counted per value before any join."""
    parts = []
    for r in layout.rules:
        if not r.referenced or r.table_name not in frames:
            continue
        parent_table, parent_col = r.referenced
        parent = frames[parent_table].select(F.col(parent_col).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
        counts = frames[r.table_name].groupBy(F.col(r.column_name).alias("_fk")).agg(F.count("*").alias("_n")).where("_fk is not null")
        orphans = counts.join(parent, F.col("_fk") == F.col("_pk"), "left_anti")
        parts.append(
            orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_rows")).select(
                F.lit(r.table_name).alias("table_name"),
                F.lit(r.column_name).alias("column_name"),
                F.lit(r.references_column).alias("references_column"),
                "orphan_rows",
            )
        )
    return _union(parts, "table_name string, column_name string, references_column string, orphan_rows bigint")


def row_rule_flags(frame: DataFrame, table: str, layout: Layout, parent_keys: Mapping[str, DataFrame]) -> DataFrame:
    """``frame`` with ``_rule``: the first declared rule the row breaks, or null.

    Rules in order: key (its primary key value is held by another row too),
    not_null, length, reference (its reference value is absent from the
    matching frame in ``parent_keys``, given as one column ``_pk``).
    """
    rules = layout.columns(table)
    df = frame
    pk = layout.primary_key(table)
    if pk:
        # Keys held by several rows, from a partial aggregate; joined back, so a key shared
        # by very many rows is never held in one window. Where they are few, no row is shuffled.
        clashes = broadcast_if_small(
            frame.groupBy(*pk)
            .agg(F.count(F.lit(1)).alias("_copies"))
            .where(F.col("_copies") > 1)
            .select(*[F.col(c).alias(f"_pk_{c}") for c in pk], F.lit(True).alias("_clash"))
        )
        cond = None
        for c in pk:
            term = F.col(c).eqNullSafe(F.col(f"_pk_{c}"))
            cond = term if cond is None else cond & term
        df = df.join(clashes, cond, "left").drop(*[f"_pk_{c}" for c in pk])
        key_bad = F.coalesce(F.col("_clash"), F.lit(False))
    else:
        key_bad = F.lit(False)
    null_bad = _any([F.col(r.column_name).isNull() for r in rules if r.not_null])
    long_bad = _any([F.length(F.col(r.column_name)) > F.lit(r.max_length) for r in rules if r.data_type == "VARCHAR"])
    ref_terms = []
    for i, r in enumerate(rules):
        if r.referenced and r.referenced[0] in parent_keys:
            # Only the values that no parent has meet the rows. They are few as a rule, so the rows needn't be shuffled for them.
            values = frame.select(F.col(r.column_name).alias(f"_ref{i}")).where(F.col(f"_ref{i}").isNotNull()).distinct()
            absent = values.join(parent_keys[r.referenced[0]], F.col(f"_ref{i}") == F.col("_pk"), "left_anti").withColumn(f"_absent{i}", F.lit(True))
            df = df.join(broadcast_if_small(absent), F.col(r.column_name) == F.col(f"_ref{i}"), "left").drop(f"_ref{i}")
            ref_terms.append(F.col(f"_absent{i}"))
    ref_bad = _any(ref_terms)
    rule = (
        F.when(key_bad, F.lit("key"))
        .when(null_bad, F.lit("not_null"))
        .when(long_bad, F.lit("length"))
        .when(ref_bad, F.lit("reference"))
    )
    out = df.withColumn("_rule", rule)
    return out.select(*frame.columns, "_rule")


def _any(terms: list[Column]) -> Column:
    out = F.lit(False)
    for t in terms:
        out = out | F.coalesce(t, F.lit(False))
    return out


def _rules_frame(spark: SparkSession, rules: list[ColumnRule]) -> DataFrame:
    return spark.createDataFrame(
        [(r.table_name, r.column_name, r.max_length) for r in rules],
        "table_name string, column_name string, max_length int",
    )


def _union(parts: list[DataFrame], schema: str) -> DataFrame:
    if not parts:
        from pyspark.sql import SparkSession as _S

        return _S.getActiveSession().createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
