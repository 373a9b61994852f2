"""Cleaning: sparse columns and rows, imputation, IQR fences and trimming.

Operators that learn statistics return a small fitted object whose
``transform`` applies them, so statistics fitted on one frame (a training
split) can be applied to another.  Statistics are collected to the driver
only as a handful of numbers per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.expressions import (
    clean_value,
    missing,
    round_half_even,
    row_present_count,
)
from tabprep.operators.quantiles import (
    approx_quantile_values,
    column_quantiles,
    quantile_values,
    unpivot_values,
)


# ---------------------------------------------------------------- sparse data


def non_null_counts(df: DataFrame, columns: Sequence[str]) -> tuple[int, dict[str, int]]:
    """Row count and per-column count of values that are neither NULL nor NaN."""
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~missing(df, c)).alias(f"_nn{i}") for i, c in enumerate(columns)],
    ).first()
    return row["_rows"], {c: row[f"_nn{i}"] for i, c in enumerate(columns)}


def sparse_column_report(df: DataFrame, prop_required: float = 0.5, key: Sequence[str] = ()) -> DataFrame:
    """Per data column: non-null count, the threshold ``round(p x rows)``
    (halves to even) and whether a sparse-column drop keeps the column."""
    columns = [c for c in df.columns if c not in key]
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~missing(df, c)).alias(f"_nn{i}") for i, c in enumerate(columns)],
    )
    # bround rounds halves to even, like the threshold rule.
    threshold = F.bround(F.col("_rows") * F.lit(float(prop_required)), 0).cast("bigint")
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_nn{i}").cast("bigint").alias("non_null"),
            threshold.alias("threshold"),
            (F.col(f"_nn{i}") >= threshold).alias("kept"),
        )
        for i, c in enumerate(columns)
    ]
    return agg.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def drop_sparse_columns(df: DataFrame, prop_required: float = 0.5, key: Sequence[str] = ()) -> DataFrame:
    """Keep data columns with at least ``round(p x rows)`` present values."""
    columns = [c for c in df.columns if c not in key]
    rows, nn = non_null_counts(df, columns)
    threshold = round_half_even(prop_required * rows)
    return df.select(*[c for c in df.columns if c in key or nn[c] >= threshold])


def drop_sparse_rows(df: DataFrame, prop_required: float = 0.75, key: Sequence[str] = ()) -> DataFrame:
    """Keep rows with at least ``round(p x c)`` present values among the c data columns."""
    columns = [c for c in df.columns if c not in key]
    threshold = round_half_even(prop_required * len(columns))
    return df.where(row_present_count(df, columns) >= F.lit(threshold))


def handle_missing_values(
    df: DataFrame,
    prop_required_column: float = 0.5,
    prop_required_row: float = 0.75,
    key: Sequence[str] = (),
) -> DataFrame:
    """Drop sparse columns, then rows missing too many of the remaining fields."""
    kept = drop_sparse_columns(df, prop_required_column, key)
    return drop_sparse_rows(kept, prop_required_row, key)


# ----------------------------------------------------------------- imputation


@dataclass
class FillModel:
    """Fill values per column, learned by one of the ``fit_*`` functions."""

    values: dict[str, object] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        out = []
        for f in df.schema.fields:
            if f.name in self.values and self.values[f.name] is not None:
                fill = F.lit(self.values[f.name]).cast(f.dataType)
                out.append(F.when(missing(df, f.name), fill).otherwise(F.col(f.name)).alias(f.name))
            else:
                out.append(F.col(f.name))
        return df.select(*out)


def fit_median(df: DataFrame, columns: Sequence[str], size_bound: int | None = None) -> FillModel:
    """Exact medians (middle pair averaged) of the present values."""
    rows = column_quantiles(df, columns, [0.5], ["median"], size_bound=size_bound).collect()
    return FillModel({r["column_name"]: r["median"] for r in rows})


def fit_approx_median(df: DataFrame, columns: Sequence[str], rank_error: float = 0.001) -> FillModel:
    """Medians whose rank lies within ``rank_error x n`` of the exact position."""
    return FillModel(
        {c: approx_quantile_values(df, c, [0.5], rank_error)[0] for c in columns}
    )


def fit_mean(df: DataFrame, columns: Sequence[str]) -> FillModel:
    row = df.agg(*[F.avg(clean_value(df, c)).alias(f"_m{i}") for i, c in enumerate(columns)]).first()
    return FillModel({c: row[f"_m{i}"] for i, c in enumerate(columns)})


def fit_constant(columns: Sequence[str], value: object) -> FillModel:
    return FillModel({c: value for c in columns})


def most_frequent(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent present value per column, ties to the smallest.

    Values are unpivoted and counted with a partial (map-side) aggregation,
    then the best ``(count, -value)`` per column wins, so no task ever holds a
    column's whole set of distinct values.
    """
    long = unpivot_values(df, columns).where(F.col("value").isNotNull())
    counts = long.groupBy("_pos", "value").agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy("_pos").agg(F.max(F.struct(F.col("_c"), (-F.col("value")).alias("_neg"))).alias("_b"))
    names = F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("_pos") + 1)
    return best.select(names.alias("column_name"), (-F.col("_b._neg")).alias("mode"), F.col("_b._c").alias("count"))


def fit_most_frequent(df: DataFrame, columns: Sequence[str]) -> FillModel:
    return FillModel({r["column_name"]: r["mode"] for r in most_frequent(df, columns).collect()})


# ------------------------------------------------------------ fences, trimming


@dataclass
class Fences:
    column: str
    q1: float | None
    q3: float | None
    k: float = 1.5

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None or self.q3 is None else self.q3 - self.q1

    @property
    def lower(self) -> float | None:
        return None if self.iqr is None else self.q1 - self.k * self.iqr

    @property
    def upper(self) -> float | None:
        return None if self.iqr is None else self.q3 + self.k * self.iqr

    def inside(self, df: DataFrame) -> Column:
        """Strictly inside the fences; NULL, NaN and a column without values fail."""
        if self.lower is None:
            return F.lit(False)
        v = clean_value(df, self.column)
        return F.coalesce((v > F.lit(self.lower)) & (v < F.lit(self.upper)), F.lit(False))


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles and ``k``-IQR fences of several columns, one row per column."""
    q = column_quantiles(df, columns, [0.25, 0.75], ["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "column_name",
        F.col("n").cast("bigint").alias("num_values"),
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper"),
    )


def fit_fences(
    df: DataFrame,
    column: str,
    k: float = 1.5,
    approx_rank_error: float | None = None,
    size_bound: int | None = None,
) -> Fences:
    if approx_rank_error is None:
        q1, q3 = quantile_values(df, column, [0.25, 0.75], size_bound=size_bound)
    else:
        q1, q3 = approx_quantile_values(df, column, [0.25, 0.75], approx_rank_error)
    return Fences(column, q1, q3, k)


def remove_outliers(
    df: DataFrame,
    columns: Sequence[str],
    k: float = 1.5,
    approx_rank_error: float | None = None,
    size_bound: int | None = None,
) -> tuple[DataFrame, list[Fences]]:
    """Sequential IQR trimming: each column's fences come from the rows left
    by the previous columns' trims, and rows outside are removed strictly.

    The fences of each step are collected as two numbers and applied as a
    literal filter, so the plan stays one scan with stacked filters that
    Catalyst pushes toward the source.  ``size_bound`` (the input row count,
    if known) bounds every step, since trimming only removes rows.
    """
    fitted = []
    out = df
    for c in columns:
        fences = fit_fences(out, c, k, approx_rank_error, size_bound)
        fitted.append(fences)
        out = out.where(fences.inside(out))
    return out, fitted


def outlier_distances(
    df: DataFrame, columns: Sequence[str], key: str, k: float = 1.5
) -> DataFrame:
    """How far each value lies above the upper and below the lower fence.

    ``<c>_upper_outliers = max(x - upper, 0)`` and
    ``<c>_lower_outliers = max(lower - x, 0)``; a missing value stays NULL.
    Columns whose names end in ``_outliers`` are never scored.
    """
    columns = [c for c in columns if not c.endswith("_outliers")]
    fences = {r["column_name"]: r for r in iqr_fences(df, columns, k).collect()}
    ups, lows = [], []
    for c in columns:
        v = clean_value(df, c)
        f = fences.get(c)  # none in an empty table
        if f is None or f["upper"] is None:
            ups.append(F.lit(None).cast("double").alias(f"{c}_upper_outliers"))
            lows.append(F.lit(None).cast("double").alias(f"{c}_lower_outliers"))
            continue
        ups.append(F.when(v.isNotNull(), F.greatest(v - F.lit(f["upper"]), F.lit(0.0))).alias(f"{c}_upper_outliers"))
        lows.append(F.when(v.isNotNull(), F.greatest(F.lit(f["lower"]) - v, F.lit(0.0))).alias(f"{c}_lower_outliers"))
    return df.select(F.col(key), *ups, *lows)


def positive_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """describe() of each column over its values greater than zero only."""
    from tabprep.operators.profile import describe

    positive = df.select(*[F.when(F.col(c) > 0, F.col(c)).alias(c) for c in columns])
    return describe(positive, columns)
