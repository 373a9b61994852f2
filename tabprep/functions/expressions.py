"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_numeric(dtype: DataType) -> bool:
    return isinstance(dtype, NumericType)


def missing(df: DataFrame, name: str) -> Column:
    """True when the value is NULL, or NaN in a floating-point column.

    The empty text and text of spaces are values, not missing.
    """
    c = F.col(name)
    if is_floating(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clean_value(df: DataFrame, name: str) -> Column:
    """The column as double with NaN mapped to NULL, ready for statistics."""
    c = F.col(name)
    if is_floating(df.schema[name].dataType):
        c = F.nanvl(c, F.lit(None).cast("double"))
    return c.cast("double")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def categorical_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if not is_numeric(f.dataType) and f.name not in exclude]


def row_missing_count(df: DataFrame, columns: Sequence[str]) -> Column:
    """Number of missing fields among ``columns`` in each row."""
    if not columns:
        return F.lit(0)
    terms = [missing(df, c).cast("int") for c in columns]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def row_present_count(df: DataFrame, columns: Sequence[str]) -> Column:
    return F.lit(len(columns)) - row_missing_count(df, columns)


def prefixed_label(prefix: str, c: Column) -> Column:
    """``prefix`` followed by the value as text, e.g. ``cluster_2``."""
    return F.concat(F.lit(prefix), c.cast("string"))


def right_closed_bin(c: Column, edges: Sequence[float]) -> Column:
    """Label of the right-closed interval ``(e_i, e_(i+1)]`` holding the value.

    Values at or below the lowest edge, above the highest edge, or NULL give NULL.
    Labels read like ``(0, 2]``.
    """
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        label = f"({_fmt_edge(lo)}, {_fmt_edge(hi)}]"
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def _fmt_edge(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else repr(float(x))


def round_half_even(x: float) -> int:
    """Round to the nearest integer, halves to even (0.5 of 5 rows gives 2)."""
    return int(round(x))
