"""Exact and approximate quantiles that scale to groups of any size.

Exact quantiles use linear interpolation at position ``(n - 1) p`` of the
sorted non-missing values (the pandas / NumPy default).  Spark's exact
``percentile`` aggregate keeps every value of a group in one buffer, which a
group holding a third of a 100 TB table cannot afford.  Instead each needed
rank is found by *bracket and select*:

0. A count per group decides the path: when no group exceeds
   ``max_bracket`` values, Spark's exact ``percentile`` is bounded and used.
1. Otherwise one aggregate per group computes a mergeable approximate
   quantile sketch (``percentile_approx``) evaluated on a fine grid.  Map-side
   partial aggregation keeps the shuffle to one sketch per group and task.
2. The grid brackets each target rank between two grid values ``lo`` and
   ``hi`` whose ranks are known to straddle it.  A second aggregate counts the
   values below ``lo``, the ties at ``lo`` and ``hi``, and collects only the
   values strictly inside the bracket, a few thousandths of the group.
3. If a bracket could still hold more than ``max_bracket`` values (a group
   of tens of millions of rows or more), the bracket is refined first with a
   sketch over its own values, shrinking it by about ``grid / 5`` per pass.

The value at each rank is then read from the sorted bracket, so the result
is exact, and nothing but per-group statistics ever leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.expressions import clean_value

GRID = 1000
ACCURACY = 4_000
MAX_BRACKET = 500_000
MAX_BROADCAST_GROUPS = 100_000
_SLACK = 2


def _grid_probs() -> list[float]:
    return [k / GRID for k in range(GRID + 1)]


def _grid_value(grid: Column, idx: Column) -> Column:
    # element_at is 1-based; grid index 0 is the first element.
    return F.element_at(grid, (idx + 1).cast("int"))


def _bracket_from_grid(grid: Column, target: Column, size: Column, lo_old: Column, hi_old: Column):
    """Grid values straddling local rank ``target`` among ``size`` values."""
    kstar = (target + 1) * F.lit(GRID) / size
    lo_idx = F.floor(kstar) - _SLACK
    hi_idx = F.ceil(kstar) + _SLACK
    lo = F.when(lo_idx >= 1, _grid_value(grid, lo_idx)).otherwise(lo_old)
    hi = F.when(hi_idx <= GRID - 1, _grid_value(grid, hi_idx)).otherwise(hi_old)
    width = F.least(hi_idx, F.lit(GRID)) - F.greatest(lo_idx, F.lit(0)) + 1
    bound = width * size / F.lit(GRID) + F.lit(2.0) * size / F.lit(ACCURACY) + 2
    # Nothing lies between equal ends, so tied values need no further pass.
    return lo, hi, F.when(lo == hi, F.lit(0.0)).otherwise(bound)


def _ge(v: Column, lo: Column) -> Column:
    return lo.isNull() | (v >= lo)


def _le(v: Column, hi: Column) -> Column:
    return hi.isNull() | (v <= hi)


def _gt(v: Column, lo: Column) -> Column:
    return lo.isNull() | (v > lo)


def _lt(v: Column, hi: Column) -> Column:
    return hi.isNull() | (v < hi)


def quantiles_by_group(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    names: Sequence[str] | None = None,
    *,
    max_bracket: int = MAX_BRACKET,
    size_bound: int | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group.

    ``size_bound``, when the caller already knows that no group holds more
    values (for instance the row count), saves the sizing pass.

    Nulls and NaN are skipped, and as in a pandas ``groupby`` rows whose group
    key is NULL belong to no group.  Returns one row per group of ``df`` (a group
    without values gets ``n = 0`` and NULL quantiles) with columns
    ``group_cols``, ``n`` and one column per probability, named by ``names``
    (default ``q0``, ``q1``, ...).
    """
    names = list(names) if names is not None else [f"q{j}" for j in range(len(probs))]
    synthetic = not group_cols
    group_cols = list(group_cols) or ["_all"]
    keys = [F.lit(0).alias("_all")] if synthetic else [F.col(g) for g in group_cols]
    base = df.select(*keys, clean_value(df, value).alias("_v"))
    for g in group_cols:
        base = base.where(F.col(g).isNotNull())
    v = F.col("_v")
    nitems = 2 * len(probs)

    # Pass 1: group sizes.  When every group is provably small, Spark's exact
    # percentile aggregate is safe: its buffer is bounded by max_bracket.
    if size_bound is not None and size_bound <= max_bracket:
        max_n, groups = size_bound, None
    else:
        sizes = base.groupBy(*group_cols).agg(F.count(v).alias("n"))
        max_n, groups = sizes.agg(F.max("n"), F.count(F.lit(1))).first()
    small_state = groups is not None and groups <= MAX_BROADCAST_GROUPS
    if max_n is None or max_n <= max_bracket:
        # Bounded groups: shuffle the values by group so several tasks share
        # the exact aggregation (at most groups x max_bracket values move).
        parts = int(base.sparkSession.conf.get("spark.sql.shuffle.partitions") or 8)
        parts = min(max(groups, 1), parts) if groups is not None else parts
        exact = base.repartition(int(parts), *group_cols).groupBy(*group_cols).agg(
            F.count(v).alias("n"), F.percentile(v, [float(p) for p in probs]).alias("_q")
        )
        out = exact.select(
            *group_cols, "n", *[F.element_at("_q", j + 1).alias(name) for j, name in enumerate(names)]
        )
        return out.drop("_all") if synthetic else out

    # Large groups: grid sketch per group, then bracket and select.
    state = base.groupBy(*group_cols).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, _grid_probs(), ACCURACY).alias("_grid"),
    )
    cols = [F.col(g) for g in group_cols] + [F.col("n")]
    n = F.col("n")
    for j, p in enumerate(probs):
        pos = (n - 1) * F.lit(float(p))
        r_lo = F.floor(pos)
        cols.append(F.when(n > 0, r_lo).alias(f"_r{2 * j}"))
        cols.append(F.when(n > 0, F.least(r_lo + 1, n - 1)).alias(f"_r{2 * j + 1}"))
        cols.append(F.when(n > 0, pos - r_lo).alias(f"_frac{j}"))
    state = state.select(*cols, "_grid")
    cols = [F.col(c) for c in state.columns if c != "_grid"]
    null_d = F.lit(None).cast("double")
    for i in range(nitems):
        lo, hi, bound = _bracket_from_grid(F.col("_grid"), F.col(f"_r{i}"), n.cast("double"), null_d, null_d)
        cols += [lo.alias(f"_lo{i}"), hi.alias(f"_hi{i}"), bound.alias(f"_bound{i}")]
    state = state.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)

    # Refine brackets that could still be too large to collect.  Every pass
    # narrows a bracket to a few grid steps or to a single tied value.
    states = [state]
    while True:
        worst = state.agg(F.max(F.greatest(*[F.col(f"_bound{i}") for i in range(nitems)]))).first()[0]
        if worst is None or worst <= max_bracket:
            break
        state = _refine(base, state, group_cols, nitems, small_state)
        states.append(state)

    # Pass 2: select the exact values inside the brackets.  Once the result
    # is computed and cached the bracket states are released; any state is
    # valid for a recomputation, since every bracket holds its rank.
    result = _select(base, state, group_cols, probs, names, nitems, small_state)
    for used in states:
        used.unpersist()
    return result.drop("_all") if synthetic else result


def _join_state(base: DataFrame, state: DataFrame, group_cols: list[str], small_state: bool) -> DataFrame:
    # The state holds one row per group.  When the group count is checked to
    # be small it is broadcast, so a hot group is never funnelled into one
    # join task; otherwise adaptive execution splits skewed partitions.
    return base.join(F.broadcast(state) if small_state else state, group_cols, "inner")


def _refine(base: DataFrame, state: DataFrame, group_cols: list[str], nitems: int, small_state: bool) -> DataFrame:
    joined = _join_state(base, state, group_cols, small_state)
    v = F.col("_v")
    keep = [F.first(F.col(c)).alias(c) for c in state.columns if c not in group_cols]
    exprs = list(keep)
    for i in range(nitems):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        inside = _ge(v, lo) & _le(v, hi)
        exprs.append(F.count_if(lo.isNotNull() & (v < lo)).alias(f"_below{i}"))
        exprs.append(F.count_if(inside).alias(f"_m{i}"))
        exprs.append(F.percentile_approx(F.when(inside, v), _grid_probs(), ACCURACY).alias(f"_g{i}"))
    agg = joined.groupBy(*group_cols).agg(*exprs)
    cols = [F.col(c) for c in state.columns if not c.startswith(("_lo", "_hi", "_bound"))]
    for i in range(nitems):
        m = F.col(f"_m{i}").cast("double")
        target = F.col(f"_r{i}") - F.col(f"_below{i}")
        lo, hi, bound = _bracket_from_grid(F.col(f"_g{i}"), target, m, F.col(f"_lo{i}"), F.col(f"_hi{i}"))
        cols += [lo.alias(f"_lo{i}"), hi.alias(f"_hi{i}"), bound.alias(f"_bound{i}")]
    return agg.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)


def _select(
    base: DataFrame,
    state: DataFrame,
    group_cols: list[str],
    probs: Sequence[float],
    names: list[str],
    nitems: int,
    small_state: bool,
) -> DataFrame:
    joined = _join_state(base, state, group_cols, small_state)
    v = F.col("_v")
    keep = [F.first(F.col(c)).alias(c) for c in state.columns if c not in group_cols and c.startswith(("n", "_r", "_frac", "_lo", "_hi"))]
    exprs = list(keep)
    for i in range(nitems):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        exprs.append(F.count_if(lo.isNotNull() & (v < lo)).alias(f"_below{i}"))
        exprs.append(F.count_if(lo.isNotNull() & (v == lo)).alias(f"_eqlo{i}"))
        exprs.append(F.count_if(hi.isNotNull() & (v == hi)).alias(f"_eqhi{i}"))
        exprs.append(F.sort_array(F.collect_list(F.when(_gt(v, lo) & _lt(v, hi), v))).alias(f"_in{i}"))
    agg = joined.where(F.col("n") > 0).groupBy(*group_cols).agg(*exprs)
    # Groups without values are taken from the state, so none is lost.
    agg = state.select(*group_cols, "n").join(agg.drop("n"), group_cols, "left")

    values = []
    for i in range(nitems):
        off = F.col(f"_r{i}") - F.coalesce(F.col(f"_below{i}"), F.lit(0))
        eqlo = F.coalesce(F.col(f"_eqlo{i}"), F.lit(0))
        inner = F.coalesce(F.col(f"_in{i}"), F.array().cast("array<double>"))
        eqhi = F.coalesce(F.col(f"_eqhi{i}"), F.lit(0))
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        size = F.size(inner)
        values.append(
            F.when(off < 0, F.lit(None))
            .when(off < eqlo, lo)
            .when(off < eqlo + size, F.element_at(inner, (off - eqlo + 1).cast("int")))
            .when(hi.isNotNull() & (lo.isNull() | (lo != hi)) & (off < eqlo + size + eqhi), hi)
            .otherwise(F.lit(None))
            .cast("double")
        )
    out = [F.col(g) for g in group_cols] + [F.col("n")]
    n = F.col("n")
    for j, name in enumerate(names):
        a, b = values[2 * j], values[2 * j + 1]
        # The same arithmetic as Spark's percentile, so both paths agree to the last digit.
        pos, below = (n - 1) * F.lit(float(probs[j])), F.col(f"_r{2 * j}")
        between = (below + 1 - pos) * a + (pos - below) * b
        q = F.when(n <= 0, F.lit(None)).when((F.col(f"_frac{j}") == 0) | (a == b), a).otherwise(between)
        out.append(q.cast("double").alias(name))
    unresolved = F.lit(False)
    for i in range(nitems):
        unresolved = unresolved | ((n > 0) & values[i].isNull())
    out.append(unresolved.alias("_unresolved"))
    result = agg.select(*out).persist(StorageLevel.MEMORY_AND_DISK)
    if result.where("_unresolved").limit(1).count() > 0:
        raise RuntimeError("quantile bracket missed its rank; the sketch guarantee was violated")
    return result.drop("_unresolved")


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    size_bound: int | None = None,
) -> DataFrame:
    """Exact quantiles of several columns at once: one row per column.

    Columns are unpivoted into ``(column_name, value)`` so all of them share
    one aggregation; each column is a group of the quantile plan.
    """
    long = unpivot_values(df, columns)
    out = quantiles_by_group(long, "value", probs, ["_pos"], names, size_bound=size_bound)
    return out.select(column_name_of(columns).alias("column_name"), *[c for c in out.columns if c != "_pos"])


def unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(_pos, value)`` rows, one per input row and column, as double.

    ``_pos`` is the 0-based position in ``columns``; an integer key keeps the
    generated rows narrow.  ``column_name_of`` maps it back to the name.
    """
    return df.select(F.posexplode(F.array(*[clean_value(df, c) for c in columns])).alias("_pos", "value"))


def column_name_of(columns: Sequence[str], pos: str = "_pos") -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in columns]), F.col(pos) + 1)


def quantile_values(
    df: DataFrame, column: str, probs: Sequence[float], size_bound: int | None = None
) -> list[float | None]:
    """Exact quantiles of one column, returned to the caller as numbers."""
    row = quantiles_by_group(df.select(column), column, probs, size_bound=size_bound).first()
    return [row[f"q{j}"] if row else None for j in range(len(probs))]  # no row for an empty table


def approx_quantiles_by_group(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    names: Sequence[str] | None = None,
    *,
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate quantiles per group with an exact count.

    Each quantile is a stored value of the group whose rank lies within
    ``rank_error * n`` of the exact position, or next to that position where
    this is less than one rank; one aggregate with a mergeable sketch, so its
    memory does not grow with the group.
    """
    group_cols = list(group_cols)
    names = list(names) if names is not None else [f"q{j}" for j in range(len(probs))]
    v = clean_value(df, value)
    # The sketch aims at rank ceil(n p), up to one below (n - 1) p.  This accuracy leaves room
    # for that from the size on at which the bound spans a whole rank; smaller groups are exact.
    accuracy = int(5.0 / rank_error)
    exprs = [F.count(v).alias("n"), F.percentile_approx(v, list(probs), accuracy).alias("_q")]
    agg = df.groupBy(*group_cols).agg(*exprs) if group_cols else df.agg(*exprs)
    return agg.select(
        *group_cols, "n", *[F.element_at("_q", j + 1).alias(name) for j, name in enumerate(names)]
    )


def approx_quantile_values(df: DataFrame, column: str, probs: Sequence[float], rank_error: float = 0.001) -> list:
    row = approx_quantiles_by_group(df.select(column), column, probs, rank_error=rank_error).first()
    return [row[f"q{j}"] if row else None for j in range(len(probs))]
