"""Replace missing values with the mart's sentinels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import MISSING_NUMBER, MISSING_TEXT

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def filled_text(c: Column | str) -> Column:
    """Text with null replaced by the text sentinel."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(MISSING_TEXT))


def filled_number(c: Column | str) -> Column:
    """A number as DOUBLE with null (and NaN) replaced by the numeric sentinel."""
    value = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(value.isNull() | F.isnan(value), F.lit(MISSING_NUMBER)).otherwise(value)


def fill_string(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace missing text in ``columns`` with the text sentinel."""
    cols = set(columns)
    return df.select(*[filled_text(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def fill_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace a missing number in ``columns`` with the numeric sentinel, as DOUBLE."""
    cols = set(columns)
    return df.select(*[filled_number(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def fill_by_type(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Fill every flat text column with the text sentinel and every numeric one with the numeric sentinel.

    Columns are chosen from ``df.schema``; numeric columns of any width become
    DOUBLE. Structs, arrays and the names in ``exclude`` are left alone.
    """
    skip = set(exclude)
    out = []
    for f in df.schema.fields:
        if f.name in skip:
            out.append(F.col(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(filled_text(f.name).alias(f.name))
        elif isinstance(f.dataType, NUMERIC_TYPES):
            out.append(filled_number(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def fill_array_default(array: Column, default_element: Column) -> Column:
    """An array that is null, empty or starts with a null element becomes ``[default_element]``.

    ``get`` is used instead of indexing because indexing past the end raises
    under ANSI mode.
    """
    first = F.get(array, 0)
    return F.when(array.isNull() | (F.size(array) == 0) | first.isNull(), F.array(default_element)).otherwise(array)
