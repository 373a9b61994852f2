"""Hypothesis tests on a measure across cohorts.

The tests reduce the data to a few statistics per cohort with ordinary
aggregates (partial on each task, final after a tiny shuffle); only the
final p-value is evaluated outside the JVM, on the one aggregated row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.functions.expressions import clean_value
from tabprep.functions.special import f_pvalue, t_pvalue
from tabprep.operators.quantiles import quantiles_by_group
from tabprep.session import materialize


def cohort_moments(df: DataFrame, value: str, group: str) -> DataFrame:
    """Per group: n, mean, sample variance, and the mean and population
    variance of the absolute deviations from the group median."""
    v = F.col(value)
    medians = quantiles_by_group(df, value, [0.5], [group], ["_median"]).select(group, "_median")
    # One row per cohort.  Adaptive execution broadcasts it from its measured
    # size; with very many cohorts it stays a shuffle join with skew splitting.
    joined = df.join(medians, group, "inner")
    z = F.abs(v - F.col("_median"))
    return joined.groupBy(group).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.var_samp(v).alias("var"),
        F.avg(z).alias("_zbar"),
        F.var_pop(z).alias("_zvar"),
    )


def _levene_w(num_groups: Column, n_total: Column, n_zbar: Column, n_zbar2: Column, within: Column) -> Column:
    # Between-group sum of squares: sum n_g zbar_g^2 - (sum n_g zbar_g)^2 / N.
    between = n_zbar2 - n_zbar * n_zbar / n_total
    return F.when(
        (num_groups >= 2) & (n_total > num_groups),
        F.try_divide((n_total - num_groups) * between, (num_groups - 1) * within),
    ).cast("double")


def levene_test(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test over every group present.

    One row: num_groups, n_total, levene_w, levene_p, reject.
    """
    x = F.col(value).cast("double")
    clean = df.select(F.col(group), x.alias("_x")).where(
        F.col(group).isNotNull() & F.col("_x").isNotNull() & ~F.isnan("_x")
    )
    m = cohort_moments(clean, "_x", group)
    n = F.col("n")
    agg = m.agg(
        F.count(F.lit(1)).cast("int").alias("num_groups"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("n_total"),
        F.sum(n * F.col("_zbar")).alias("_nz"),
        F.sum(n * F.col("_zbar") ** 2).alias("_nz2"),
        F.sum(n * F.col("_zvar")).alias("_within"),
    )
    g, big_n = F.col("num_groups"), F.col("n_total")
    w = _levene_w(g, big_n, F.col("_nz"), F.col("_nz2"), F.col("_within"))
    out = agg.select("num_groups", "n_total", w.alias("levene_w"))
    out = out.select("*", f_pvalue(F.col("levene_w"), g - 1, big_n - g).alias("levene_p"))
    return out.select(
        "num_groups",
        "n_total",
        "levene_w",
        "levene_p",
        F.coalesce(F.col("levene_p") < F.lit(alpha), F.lit(False)).alias("reject"),
    )


def compare_means(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """Welch's test of equal means over all groups, whose variances may differ.

    One row: num_groups, n_total, welch_f, df1, df2, welch_p, means_differ.  Only
    groups with at least two values take part.  Fewer than two groups, or a group
    without any variance, give NULL tests and a false verdict.  The statistics of
    the groups, a few numbers each, meet in one row.
    """
    x = clean_value(df, value)
    groups = (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.count(x).alias("n"), F.avg(x).alias("m"), F.var_samp(x).alias("v"))
        .where(F.col("n") >= 2)
    )
    one = groups.agg(
        F.count(F.lit(1)).cast("int").alias("num_groups"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_total"),
        F.coalesce(F.min("v") > 0, F.lit(False)).alias("_vary"),
        F.sort_array(F.collect_list(F.struct("n", "m", F.try_divide("n", "v").alias("w")))).alias("_groups"),
    )

    def total(term) -> Column:
        return F.aggregate("_groups", F.lit(0.0), lambda so_far, g: so_far + term(g))

    g = F.col("num_groups").cast("double")
    one = one.withColumn("_groups", F.when(F.col("_vary") & (g >= 2), F.col("_groups")))
    one = one.withColumn("_s", total(lambda x: x["w"]))
    one = one.withColumn("_m", total(lambda x: x["w"] * x["m"]) / F.col("_s"))
    one = one.withColumn("_h", total(lambda x: (1 - x["w"] / F.col("_s")) ** 2 / (x["n"] - 1)))
    one = one.withColumn("_between", total(lambda x: x["w"] * (x["m"] - F.col("_m")) ** 2))
    usable = F.col("_between").isNotNull()
    tested = one.select(
        "num_groups",
        "n_total",
        F.when(usable, F.col("_between") / (g - 1) / (1 + 2 * (g - 2) * F.col("_h") / (g * g - 1))).alias("welch_f"),
        F.when(usable, F.col("num_groups") - 1).cast("int").alias("df1"),
        F.when(usable, (g * g - 1) / (3 * F.col("_h"))).alias("df2"),
    )
    tested = tested.withColumn("welch_p", f_pvalue(F.col("welch_f"), F.col("df1"), F.col("df2")))
    return tested.withColumn("means_differ", F.coalesce(F.col("welch_p") < F.lit(alpha), F.lit(False)))


def compare_distributions(df: DataFrame, columns: Sequence[str], cohort: str, alpha: float = 0.05, ranges: int = 64) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test of each column between the rows where ``cohort`` is true and false.

    One row per column: ``column_name``, the number of values on either side
    (``n_true``, ``n_false``), ``ks``, the greatest difference between the shares of
    both sides at or below any value, and whether it ``differs`` from chance at
    ``alpha``.  A side without values gives a null ``ks`` and false.

    Equal values are counted first.  The distinct ones of a column are cut into
    ``ranges``; each range starts from the sums of those before it, so no task has
    to sort a whole column.
    """
    measures = F.array(*[F.struct(F.lit(c).alias("column_name"), clean_value(df, c).alias("value")) for c in columns])
    long = df.select(F.col(cohort).alias("side"), F.explode(measures).alias("m")).select("side", "m.*").dropna()
    counts = materialize(long.groupBy("column_name", "value").agg(F.count_if("side").alias("a"), F.count_if(~F.col("side")).alias("b")))
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    cuts = counts.groupBy("column_name").agg(F.percentile_approx("value", shares, 10 * ranges).alias("cuts"), F.sum("a").alias("n_true"), F.sum("b").alias("n_false"))
    # One row per column.
    placed = counts.join(F.broadcast(cuts), "column_name").withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")
    before = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("column_name", "range").agg(F.sum("a").alias("_a"), F.sum("b").alias("_b"))
    sums = sums.select("column_name", "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_a", "_b")])
    upto = Window.partitionBy("column_name", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda c, n: F.try_divide(F.col(f"_{c}") + F.sum(c).over(upto), F.col(n))
    apart = placed.join(sums, ["column_name", "range"]).select("column_name", "n_true", "n_false", F.abs(share("a", "n_true") - share("b", "n_false")).alias("d"))
    tested = apart.groupBy("column_name").agg(F.first("n_true").alias("n_true"), F.first("n_false").alias("n_false"), F.max("d").alias("ks"))
    n, m = F.col("n_true"), F.col("n_false")
    limit = F.sqrt(F.lit(-math.log(alpha / 2) / 2) * F.try_divide(n + m, n.cast("double") * m))
    named = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return named.join(tested, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_true", "n_false")], "ks", F.coalesce(F.col("ks") > limit, F.lit(False)).alias("differs")
    )


def compare_cohorts(
    df: DataFrame,
    value: str,
    cohort_a: Column,
    cohort_b: Column,
    label_a: str,
    label_b: str,
    alpha: float = 0.05,
) -> DataFrame:
    """Do two cohorts differ in the spread and the mean of ``value``?

    One row: sizes, means and sample variances of each cohort, the
    median-centred Levene W and p, Welch's t, degrees of freedom and two-sided
    p, and the verdicts at ``alpha``.  Rows in neither cohort are ignored; a
    cohort with fewer than two values gives NULL tests and false verdicts.
    """
    cohort = F.when(cohort_a, F.lit("a")).when(cohort_b, F.lit("b"))
    tagged = df.select(cohort.alias("_cohort"), F.col(value).cast("double").alias("_x")).where(
        F.col("_cohort").isNotNull() & F.col("_x").isNotNull() & ~F.isnan("_x")
    )
    m = cohort_moments(tagged, "_x", "_cohort")
    n = F.col("n")

    def side(c: str, s: str) -> Column:
        return F.max(F.when(F.col("_cohort") == s, F.col(c)))

    wide = m.agg(
        F.coalesce(side("n", "a"), F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce(side("n", "b"), F.lit(0)).cast("bigint").alias("n_b"),
        side("mean", "a").alias("mean_a"),
        side("mean", "b").alias("mean_b"),
        side("var", "a").alias("var_a"),
        side("var", "b").alias("var_b"),
        F.count(F.lit(1)).cast("int").alias("_g"),
        F.sum(n * F.col("_zbar")).alias("_nz"),
        F.sum(n * F.col("_zbar") ** 2).alias("_nz2"),
        F.sum(n * F.col("_zvar")).alias("_within"),
    )
    na, nb = F.col("n_a"), F.col("n_b")
    ok = (na >= 2) & (nb >= 2)
    va = F.col("var_a") / na
    vb = F.col("var_b") / nb
    big_n = na + nb
    w = F.when(ok, _levene_w(F.lit(2), big_n, F.col("_nz"), F.col("_nz2"), F.col("_within")))
    t = F.when(ok, F.try_divide(F.col("mean_a") - F.col("mean_b"), F.sqrt(va + vb))).cast("double")
    dof = F.when(ok, F.try_divide((va + vb) ** 2, va**2 / (na - 1) + vb**2 / (nb - 1))).cast("double")
    tested = wide.select(
        F.lit(label_a).alias("cohort_a"),
        F.lit(label_b).alias("cohort_b"),
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        "var_a",
        "var_b",
        w.alias("levene_w"),
        t.alias("welch_t"),
        dof.alias("welch_df"),
        big_n.alias("_n"),
    )
    tested = tested.select(
        "*",
        f_pvalue(F.col("levene_w"), F.lit(1), F.col("_n") - 2).alias("levene_p"),
        t_pvalue(F.col("welch_t"), F.col("welch_df")).alias("welch_p"),
    )
    return tested.select(
        "cohort_a",
        "cohort_b",
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        "var_a",
        "var_b",
        "levene_w",
        "levene_p",
        "welch_t",
        "welch_df",
        "welch_p",
        F.coalesce(F.col("levene_p") < F.lit(alpha), F.lit(False)).alias("variances_differ"),
        F.coalesce(F.col("welch_p") < F.lit(alpha), F.lit(False)).alias("means_differ"),
    )
