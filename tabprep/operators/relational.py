"""Relational building blocks: filters, latest row per key, lookups, sampling."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.expressions import is_numeric


def in_year(c: str | Column, year: int) -> Column:
    """Dates of one calendar year as a half-open range, so Parquet row groups
    and partitions outside the year are skipped by the pushed-down filter."""
    col = F.col(c) if isinstance(c, str) else c
    return (col >= F.lit(dt.date(year, 1, 1))) & (col < F.lit(dt.date(year + 1, 1, 1)))


def require_not_null(*names: str) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` is one of ``values``; NULL never matches."""
    return df.where(F.col(column).isin(list(values)))


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """The whole latest row of each key: largest ``order_by`` tuple wins.

    Written as a hash aggregate of ``max(struct(order_by..., carry...))``
    rather than a window, so each task pre-aggregates its rows and a key that
    holds a third of the data costs one small partial result per task, never a
    sort of all its rows.  The winner's fields all come from one row.
    """
    fields = [*order_by, *[c for c in carry if c not in order_by]]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in fields])


def attach_lookups(df: DataFrame, lookups: Mapping[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Left-join each code table on its code column, adding the description.

    ``lookups`` maps a name to ``(table, code column, description column)``.
    NULL or unknown codes keep their row with a NULL description.  Code tables
    are tiny, and Catalyst broadcasts them from their measured size, so the
    hot land-use code never concentrates in one join task.
    """
    out = df
    for table, code, desc in lookups.values():
        out = out.join(table.select(code, desc), on=code, how="left")
    return out


def keep_rows_of(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Left join to another keyed table that contributes no column.

    The other table's keys are de-duplicated first, so rows are never
    repeated or removed; the optimizer is free to drop the join.
    """
    return df.join(other.select(key).distinct(), on=key, how="left")


def link_coverage(tables: Mapping[str, DataFrame], links: Sequence[tuple[str, str, str]]) -> DataFrame:
    """For each link ``(from_table, column, to_table)``, how many rows find a partner.

    A row matches if its value occurs in the column of the same name in
    ``to_table``.  Per link: ``num_rows``, those with no value (``num_missing``),
    with a partner (``num_matched``) and without one (``num_unmatched``), and the
    distinct values without one.  Every stored row counts, repeats included, but
    no row is repeated by a partner that occurs several times: rows are counted
    per value first, on every task, and only distinct values meet.  A value that
    most rows share is therefore one row of the join.
    """
    numbered = [*enumerate(links)]
    sides = []
    for name in dict.fromkeys(f for f, _, _ in links):
        own = [F.struct(F.lit(i).alias("link"), F.col(c).alias("value")) for i, (f, c, _) in numbered if f == name]
        sides.append(tables[name].select(F.explode(F.array(*own)).alias("v")).select("v.*"))
    counts = reduce(DataFrame.union, sides).groupBy("link", "value").agg(F.count(F.lit(1)).alias("n"))
    partners = []
    for column, name in dict.fromkeys((c, t) for _, c, t in links):
        served = F.array(*[F.lit(i) for i, (_, c, t) in numbered if (c, t) == (column, name)])
        values = tables[name].select(F.col(column).alias("value")).dropna().distinct()
        partners.append(values.select(F.explode(served).alias("link"), "value"))
    known = reduce(DataFrame.union, partners).withColumn("found", F.lit(True))
    missing, found = F.col("value").isNull(), F.col("found").isNotNull()
    sums = counts.join(known, ["link", "value"], "left").groupBy("link").agg(
        F.sum("n").alias("num_rows"),
        F.sum(F.when(missing, F.col("n"))).alias("num_missing"),
        F.sum(F.when(found, F.col("n"))).alias("num_matched"),
        F.sum(F.when(~missing & ~found, F.col("n"))).alias("num_unmatched"),
        F.count_if(~missing & ~found).alias("num_unmatched_values"),
    )
    spark = next(iter(tables.values())).sparkSession
    named = spark.createDataFrame([(i, *link) for i, link in numbered], "link int, from_table string, column_name string, to_table string")
    names = [c for c in sums.columns if c != "link"]
    return named.join(sums, "link", "left").select(
        "from_table", "column_name", "to_table", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in names]
    )


def remove_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop named columns; a name that is not a column is an error."""
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise ValueError(f"cannot remove absent columns: {absent}")
    return df.drop(*columns)


def rename_columns(df: DataFrame, names: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Rename every column by position (a list of new names) or some by mapping.

    A list must name every column; a mapping may only name existing columns.
    """
    if isinstance(names, Mapping):
        absent = [c for c in names if c not in df.columns]
        if absent:
            raise ValueError(f"cannot rename absent columns: {absent}")
        return df.withColumnsRenamed(dict(names))
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def drop_by_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.endswith(suffix)])


def select_by_type(df: DataFrame, numeric: bool) -> DataFrame:
    return df.select(*[f.name for f in df.schema.fields if is_numeric(f.dataType) == numeric])


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are copies."""
    return df.dropDuplicates([key])


def first_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key (a top-k, not a full sort)."""
    return df.orderBy(F.col(key).asc()).limit(n)


def sample_rows(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, repeatable by seed.

    Rows are ranked by a seeded 64-bit hash of their key, which behaves as a
    random permutation, and the first ``n`` are kept with a top-k.  The draw
    depends only on the keys, never on partitioning or row order.
    """
    rank = F.xxhash64(F.lit(int(seed)), F.col(key))
    return df.withColumn("_draw", rank).orderBy("_draw", key).limit(n).drop("_draw")
