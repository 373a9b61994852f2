"""Linear least squares and correlation from one aggregate of co-moments.

Rows are only read to sum means, variances and covariances, which Spark
aggregates partly on every task.  What reaches the driver has a size that
depends on the number of features alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.expressions import clean_value
from tabprep.functions.special import t_pvalue

#: Directions in which standardised features vary by less than this share count as dependent.
DEPENDENT = 1e-10


@dataclass
class LinearModel:
    """``intercept`` plus each feature times its coefficient; ``intercept`` is None if nothing was learned."""

    coefficients: dict[str, float]
    intercept: float | None
    #: Mean of the target over the rows learned from.
    mean: float | None

    def predict(self, df: DataFrame) -> Column:
        """The prediction; null where a feature is null or NaN."""
        terms = [clean_value(df, c) * F.lit(b) for c, b in self.coefficients.items()]
        return reduce(lambda a, b: a + b, terms, F.lit(self.intercept).cast("double"))


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> LinearModel:
    """Ordinary least squares of ``target`` on ``features`` with an intercept.

    Rows with a null or NaN among these columns are left out.  Features may be
    constant or depend on each other: among the equally good fits, the one with
    the smallest coefficients of the standardised features is taken.
    """
    names = [*features, target]
    rows = df.select(*[clean_value(df, c).alias(f"_{i}") for i, c in enumerate(names)]).dropna()
    pairs = [*combinations_with_replacement(range(len(names)), 2)]
    row = rows.agg(
        *[F.avg(f"_{i}").alias(f"_m{i}") for i in range(len(names))],
        *[F.covar_pop(f"_{i}", f"_{j}").alias(f"_c{i}_{j}") for i, j in pairs],
    ).first()
    if row["_m0"] is None:
        return LinearModel({c: 0.0 for c in features}, None, None)
    means = np.array([row[f"_m{i}"] for i in range(len(names))])
    cov = np.zeros((len(names), len(names)))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"_c{i}_{j}"]
    spread = np.sqrt(np.diag(cov)[:-1])
    varies = spread > 1e-12 * np.abs(means[:-1])
    scale = np.where(varies, spread, 1.0)
    usable = np.outer(varies, varies)
    inverse = np.linalg.pinv(np.where(usable, cov[:-1, :-1] / np.outer(scale, scale), 0.0), rcond=DEPENDENT, hermitian=True)
    slopes = inverse @ np.where(varies, cov[:-1, -1] / scale, 0.0) / scale
    return LinearModel(dict(zip(features, map(float, slopes))), float(means[-1] - slopes @ means[:-1]), float(means[-1]))


def errors_by_part(parts: dict[str, DataFrame], target: str, model: LinearModel) -> DataFrame:
    """Per part that has rows: their number, the root mean squared error of the
    model and that of always predicting the mean it was fitted with."""
    y = F.col(target)
    judged = [
        df.select(F.lit(name).alias("split"), (y - model.predict(df)).alias("_e"), (y - F.lit(model.mean).cast("double")).alias("_b"))
        for name, df in parts.items()
    ]
    return reduce(DataFrame.union, judged).groupBy("split").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
        F.sqrt(F.avg(F.col("_b") * F.col("_b"))).alias("baseline_rmse"),
    )


def _with_p_value(df: DataFrame, r: str, freedom: Column, p: str) -> DataFrame:
    """Adds the two-sided p-value of a correlation; null where it is 1 or -1, up to rounding."""
    rest = 1 - F.col(r) * F.col(r)
    t = F.when(rest > 1e-14, F.col(r) * F.sqrt(freedom / rest))
    return df.withColumn(p, t_pvalue(t, freedom))


def correlations(df: DataFrame, columns: Sequence[str], target: str, control: str) -> DataFrame:
    """Pearson correlation of each column with ``target``, alone and with ``control`` held fixed.

    One row per column: ``num_rows`` rows where the column, target and control
    are all present, ``r`` and ``partial_r``, and their two-sided p-values.
    These four are null for fewer than four rows or where one of the three has
    a single value.  All columns share one pass: each row gives one short row
    per column, and tasks reduce these to a few sums per column.
    """
    y, z = clean_value(df, target), clean_value(df, control)
    measures = F.array(*[F.struct(F.lit(c).alias("column_name"), clean_value(df, c).alias("x")) for c in columns])
    rows = df.select(y.alias("y"), z.alias("z"), F.explode(measures).alias("m")).select("m.*", "y", "z")
    used = F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()
    rows = rows.select("column_name", *[F.when(used, F.col(c)).alias(c) for c in "xyz"])
    sums = rows.groupBy("column_name").agg(
        F.count("x").alias("num_rows"),
        *[F.covar_pop(a, b).alias(a + b) for a, b in ("xx", "yy", "zz", "xy", "xz", "yz")],
        *[(F.max(a) > F.min(a)).alias(f"{a}_varies") for a in "xyz"],
    )
    usable = (F.col("num_rows") >= 4) & F.col("x_varies") & F.col("y_varies") & F.col("z_varies")

    def pearson(a: str, b: str) -> Column:
        r = F.try_divide(F.col(a + b), F.sqrt(F.col(a + a)) * F.sqrt(F.col(b + b)))
        return F.when(usable & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))

    simple = sums.select("column_name", "num_rows", pearson("x", "y").alias("r"), pearson("x", "z").alias("_xz"), pearson("y", "z").alias("_yz"))
    free = (1 - F.col("_xz") ** 2) * (1 - F.col("_yz") ** 2)
    partial = F.when(free > 1e-14, (F.col("r") - F.col("_xz") * F.col("_yz")) / F.sqrt(free))
    bounded = F.when(partial.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), partial)))
    found = simple.withColumn("partial_r", bounded)
    found = _with_p_value(found, "r", F.when(F.col("r").isNotNull(), F.col("num_rows") - 2), "p")
    found = _with_p_value(found, "partial_r", F.when(F.col("partial_r").isNotNull(), F.col("num_rows") - 3), "partial_p")
    # A table without rows still has a row for every column.
    spark = df.sparkSession
    named = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return named.join(found, "column_name", "left").select(
        "column_name", F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows"), "r", "p", "partial_r", "partial_p"
    )
