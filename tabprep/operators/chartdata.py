"""Chart data: the numbers behind box plots, scatter grids and overlays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.operators.quantiles import quantiles_by_group


def box_stats(df: DataFrame, value: str, group: str, k: float = 1.5) -> DataFrame:
    """Per group: n, exact quartiles, whiskers and the outlier count.

    Whiskers are the furthest values inside the inclusive ``k``-IQR fences;
    outliers are the values outside them.  Quartiles are exact (see
    ``quantiles_by_group``).  The per-group fences are joined back without a
    hint: adaptive execution broadcasts them from their measured size (one
    row per group), and splits a hot group's partition if they are large.
    """
    v = F.col(value)
    tagged = df.select(F.col(group), v.cast("double").alias("_x")).where(
        F.col(group).isNotNull() & F.col("_x").isNotNull() & ~F.isnan("_x")
    )
    q = quantiles_by_group(tagged, "_x", [0.25, 0.5, 0.75], [group], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(
        group, "n", "q1", "median", "q3",
        (F.col("q1") - F.lit(k) * iqr).alias("_lo"),
        (F.col("q3") + F.lit(k) * iqr).alias("_hi"),
    )
    x = F.col("_x")
    inside = (x >= F.col("_lo")) & (x <= F.col("_hi"))
    extremes = tagged.join(fences.select(group, "_lo", "_hi"), group, "inner").groupBy(group).agg(
        F.min(F.when(inside, x)).alias("whisker_low"),
        F.max(F.when(inside, x)).alias("whisker_high"),
        F.count_if(~inside).cast("bigint").alias("num_outliers"),
    )
    return fences.join(extremes, group, "left").select(
        group,
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.coalesce(F.col("num_outliers"), F.lit(0)).cast("bigint").alias("num_outliers"),
    )


def grid_counts(df: DataFrame, x: str, y: str, strata: list, bins: int = 20) -> DataFrame:
    """Joint distribution of two measures as counts on an equal-width grid.

    ``x_bin = floor((x - min) / w)`` with ``w = (max - min) / bins``, the
    maximum going to the last bin and a constant axis to bin 0.  Ranges come
    from one aggregate over all rows; counting is a grouped aggregate.
    """
    lim = df.agg(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1")).first()

    def bin_of(col: str, lo, hi):
        if lo is None:
            return F.lit(None).cast("int")
        if hi == lo:
            return F.when(F.col(col).isNotNull(), F.lit(0))
        w = (hi - lo) / bins
        raw = F.floor((F.col(col) - F.lit(lo)) / F.lit(w)).cast("int")
        return F.least(raw, F.lit(bins - 1))

    binned = df.select(*strata, bin_of(x, lim["x0"], lim["x1"]).alias("x_bin"), bin_of(y, lim["y0"], lim["y1"]).alias("y_bin"))
    return binned.groupBy(*binned.columns).agg(F.count(F.lit(1)).alias("num_rows"))
