"""Flatten nested records into one flat row of leaf columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaves(schema: T.StructType, path: tuple[str, ...]) -> list[tuple[tuple[str, ...], T.DataType]]:
    out: list[tuple[tuple[str, ...], T.DataType]] = []
    for field in schema.fields:
        here = path + (field.name,)
        if isinstance(field.dataType, T.StructType):
            out.extend(_leaves(field.dataType, here))
        else:
            out.append((here, field.dataType))
    return out


def flat_columns(schema: T.StructType, sep: str = "_", lower: bool = True) -> list[Column]:
    """Columns that select every leaf of ``schema`` under a path-joined name.

    Structs are walked recursively; arrays and maps stay whole. A null struct
    gives nulls in all of its leaves. Two leaves that would get the same name
    raise, instead of one silently shadowing the other.
    """
    seen: dict[str, tuple[str, ...]] = {}
    cols: list[Column] = []
    for path, _ in _leaves(schema, ()):
        name = sep.join(path)
        if lower:
            name = name.lower()
        if name in seen:
            raise ValueError(f"flattened name {name!r} is produced by both {seen[name]} and {path}")
        seen[name] = path
        ref = F.col(path[0])
        for part in path[1:]:
            ref = ref.getField(part)
        cols.append(ref.alias(name))
    return cols


def flatten_structs(df: DataFrame, sep: str = "_", lower: bool = True) -> DataFrame:
    """Flatten all struct columns of ``df`` into leaf columns, keeping column order."""
    return df.select(*flat_columns(df.schema, sep=sep, lower=lower))
