"""Splitting, encoding and scaling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.expressions import clean_value

# ---------------------------------------------------------------- the split

_PREFIX = 4  # hex digits per refinement level: 65,536 buckets
_COLLECT_LIMIT = 200_000
#: Values of a column that one-hot encoding turns into columns.
MAX_LEVELS = 10_000


def split_sizes(n: int, test_share: float = 0.2, validate_share: float = 0.3) -> dict[str, int]:
    """Part sizes: test ``ceil(0.2 n)``, validate ``ceil(0.3 (n - test))``, train the rest."""
    test = math.ceil(test_share * n)
    validate = math.ceil(validate_share * (n - test))
    return {"train": n - test - validate, "validate": validate, "test": test}


def split_hash(key: str, seed: str) -> Column:
    """Lowercase hex MD5 of ``seed`` followed by the decimal key."""
    return F.md5(F.concat(F.lit(seed), F.col(key).cast("string")))


def _row_at_ranks(
    hashed: DataFrame, key: str, ranks: Sequence[int], first_counts: dict[str, int] | None = None
) -> dict[int, tuple[str, object]]:
    """The ``(hash, key)`` of the rows at the given 0-based ranks.

    Ranks are located without a global sort: rows are counted per hash
    prefix (at most 65,536 counts reach the driver), and only the buckets that
    hold a wanted rank are refined by the next prefix digits, until a bucket
    is small enough to be sorted on its own.
    """
    found: dict[int, tuple[str, object]] = {}
    pending = {r: ("", r) for r in ranks}  # rank -> (known prefix, rank within it)
    depth = 0
    while pending:
        depth += _PREFIX
        prefixes = sorted({p for p, _ in pending.values()})
        if depth == _PREFIX and first_counts is not None:
            counts = first_counts
        else:
            scope = hashed.where(F.substring("_h", 1, depth - _PREFIX).isin(prefixes)) if depth > _PREFIX else hashed
            counts = {
                r["_p"]: r["_c"]
                for r in scope.groupBy(F.substring("_h", 1, depth).alias("_p"))
                .agg(F.count(F.lit(1)).alias("_c"))
                .collect()
            }
        next_pending = {}
        small: dict[str, list[int]] = {}
        for rank, (prefix, offset) in pending.items():
            cum = 0
            for p in sorted(k for k in counts if k.startswith(prefix)):
                if offset < cum + counts[p]:
                    if counts[p] <= _COLLECT_LIMIT or depth >= 32:
                        small.setdefault(p, []).append(rank)
                        next_pending[rank] = (p, offset - cum)
                    else:
                        next_pending[rank] = (p, offset - cum)
                    break
                cum += counts[p]
        if small:
            rows = (
                hashed.where(F.substring("_h", 1, depth).isin(list(small)))
                .select("_h", key)
                .collect()
            )
            by_prefix: dict[str, list] = {}
            for r in rows:
                by_prefix.setdefault(r["_h"][:depth], []).append((r["_h"], r[key]))
            for p, wanted in small.items():
                ordered = sorted(by_prefix.get(p, []))
                for rank in wanted:
                    found[rank] = ordered[next_pending[rank][1]]
                    del next_pending[rank]
        pending = next_pending
    return found


def _le_cut(h: Column, k: Column, cut: tuple[str, object]) -> Column:
    return (h < F.lit(cut[0])) | ((h == F.lit(cut[0])) & (k <= F.lit(cut[1])))


@dataclass
class SplitModel:
    """The last ``(hash, key)`` of the test part and of the validate part; None for an empty part."""

    key: str
    seed: str
    test: tuple[str, object] | None
    validate: tuple[str, object] | None

    def label(self) -> Column:
        h, k = split_hash(self.key, self.seed), F.col(self.key)
        label = F.lit("train")
        if self.validate:
            label = F.when(_le_cut(h, k, self.validate), F.lit("validate")).otherwise(label)
        return F.when(_le_cut(h, k, self.test), F.lit("test")).otherwise(label) if self.test else label

    def transform(self, df: DataFrame) -> DataFrame:
        """The key, the ``split`` label and then the other columns."""
        return df.select(F.col(self.key), self.label().alias("split"), *[c for c in df.columns if c != self.key])


def fit_split(
    df: DataFrame,
    key: str,
    seed: str = "1234:",
    test_share: float = 0.2,
    validate_share: float = 0.3,
) -> SplitModel:
    """Where the keys of ``df`` are cut into parts; see ``train_validate_test_split``."""
    hashed = df.select(key, split_hash(key, seed).alias("_h"))
    # At most 65,536 prefix counts: bounded whatever the row count.
    counts = {
        r["_p"]: r["_c"]
        for r in hashed.groupBy(F.substring("_h", 1, _PREFIX).alias("_p")).agg(F.count(F.lit(1)).alias("_c")).collect()
    }
    n = sum(counts.values())
    sizes = split_sizes(n, test_share, validate_share)
    last = {"test": sizes["test"] - 1, "validate": sizes["test"] + sizes["validate"] - 1}
    cuts = _row_at_ranks(hashed, key, sorted({r for r in last.values() if r >= 0}), counts) if n else {}
    return SplitModel(key, seed, *(cuts[last[part]] if sizes[part] else None for part in ("test", "validate")))


def train_validate_test_split(
    df: DataFrame,
    key: str,
    seed: str = "1234:",
    test_share: float = 0.2,
    validate_share: float = 0.3,
) -> DataFrame:
    """Add a ``split`` column: 'train', 'validate' or 'test'.

    Rows are ranked by the MD5 of ``seed`` and the key, ties by key; the first
    test-size ranks are test, the next validate-size ranks validate, the rest
    train.  A row's part depends only on the set of keys, never on row order
    or partitioning.  The key must be unique and non-null.  The cut points are
    found by counting rows per hash prefix, so no global sort or window over
    all rows is needed; labelling is then a projection.
    """
    return fit_split(df, key, seed, test_share, validate_share).transform(df)


def split_parts(df: DataFrame) -> dict[str, DataFrame]:
    return {part: df.where(F.col("split") == part).drop("split") for part in ("train", "validate", "test")}


@dataclass
class LabelledPart:
    """One part of a split, with its features and its target.

    ``rows`` has both side by side, so a model can learn from or be compared
    with the target without joining the two frames again.
    """

    rows: DataFrame
    key: str
    target: str

    @property
    def X(self) -> DataFrame:
        """The key and the features, without the target."""
        return self.rows.drop(self.target)

    @property
    def y(self) -> DataFrame:
        """The key and the target."""
        return self.rows.select(self.key, self.target)


def labelled_parts(df: DataFrame, key: str, target: str) -> dict[str, LabelledPart]:
    """The parts of a split frame, by name, for a model of ``target``."""
    return {name: LabelledPart(rows, key, target) for name, rows in split_parts(df).items()}


def features_and_target(df: DataFrame, key: str, target: str) -> dict[str, DataFrame]:
    """Each part as features without the target and as ``(key, target)``."""
    out = {}
    for name, part in labelled_parts(df, key, target).items():
        out[f"X_{name}"] = part.X
        out[f"y_{name}"] = part.y
    return out


# ----------------------------------------------------------------- encoding


@dataclass
class OneHotModel:
    column: str
    levels: list

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the column by trailing ``<column>_<level>`` indicators; NULL
        and levels unseen at fit time give all zeros."""
        c = F.col(self.column)
        kept = [x for x in df.columns if x != self.column]
        names = self.indicator_names(kept)
        ind = [F.coalesce((c == F.lit(v)).cast("int"), F.lit(0)).alias(name) for v, name in zip(self.levels, names)]
        return df.select(*kept, *ind)

    def indicator_names(self, taken: Sequence[str]) -> list[str]:
        """``<column>_<level>``; a number is added where only case would tell two names apart."""
        used, names = {x.lower() for x in taken}, []
        for level in self.levels:
            name = base = f"{self.column}_{level}"
            number = 2
            while name.lower() in used:
                name = f"{base}_{number}"
                number += 1
            used.add(name.lower())
            names.append(name)
        return names


def fit_one_hot(df: DataFrame, column: str, drop_first: bool = True) -> OneHotModel:
    """Levels are the distinct present values in sorted order, the first dropped.

    Each level becomes a column of the result, so a column with more than
    ``MAX_LEVELS`` values is refused before they reach the driver.
    """
    distinct = df.where(F.col(column).isNotNull()).select(column).distinct()
    levels = sorted(r[0] for r in distinct.limit(MAX_LEVELS + 1).collect())
    if len(levels) > MAX_LEVELS:
        raise ValueError(f"{column} has more than {MAX_LEVELS} distinct values; that is too many for a column each")
    return OneHotModel(column, levels[1:] if drop_first else levels)


# ------------------------------------------------------------------ scaling


@dataclass
class LinearScaler:
    """``(x - offset) / scale`` per column; a zero scale divides by 1."""

    offsets: dict[str, float]
    scales: dict[str, float]

    def expr(self, df: DataFrame, column: str) -> Column:
        scale = self.scales[column]
        offset = self.offsets[column]
        if offset is None:
            return F.lit(None).cast("double")
        scale = 1.0 if scale is None or scale == 0 else scale
        return (clean_value(df, column) - F.lit(offset)) / F.lit(scale)

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Scale the fitted columns in place, or add them as ``<column><suffix>``."""
        if not suffix:
            return df.select(*[self.expr(df, c).alias(c) if c in self.offsets else F.col(c) for c in df.columns])
        return df.select(*df.columns, *[self.expr(df, c).alias(c + suffix) for c in self.offsets])


def fit_min_max(df: DataFrame, columns: Sequence[str]) -> LinearScaler:
    row = df.agg(
        *[F.min(clean_value(df, c)).alias(f"_lo{i}") for i, c in enumerate(columns)],
        *[F.max(clean_value(df, c)).alias(f"_hi{i}") for i, c in enumerate(columns)],
    ).first()
    offsets = {c: row[f"_lo{i}"] for i, c in enumerate(columns)}
    scales = {
        c: (None if row[f"_lo{i}"] is None else row[f"_hi{i}"] - row[f"_lo{i}"]) for i, c in enumerate(columns)
    }
    return LinearScaler(offsets, scales)


def fit_standard(df: DataFrame, columns: Sequence[str]) -> LinearScaler:
    """Mean and population standard deviation per column."""
    row = df.agg(
        *[F.avg(clean_value(df, c)).alias(f"_m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(clean_value(df, c)).alias(f"_s{i}") for i, c in enumerate(columns)],
    ).first()
    return LinearScaler(
        {c: row[f"_m{i}"] for i, c in enumerate(columns)}, {c: row[f"_s{i}"] for i, c in enumerate(columns)}
    )
