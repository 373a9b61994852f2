"""Mall customers: profile, clean, split, encode, scale and segment.

``customer_id`` is the row key: it never counts as a feature or a data
column.  Rows sharing a ``customer_id`` are copies of one customer; jobs
that model customers count each customer once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.expressions import numeric_columns, prefixed_label
from tabprep.operators import clean, cluster, features, profile
from tabprep.operators.relational import distinct_by_key, first_rows, remove_columns
from tabprep.sources.tables import read_table

KEY = "customer_id"
# Numeric measures, in the order trimming visits them.
MEASURES = ("age", "annual_income", "spending_score")
SEGMENT_FEATURES = ("annual_income", "spending_score")
SPLIT_SEED = "1234:"
KMEANS_SEED = 123


def load_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored row, repeats included, columns unchanged."""
    return read_table(spark, base_dir, "mall_customers")


def customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer."""
    return distinct_by_key(load_customers(spark, base_dir), KEY)


def data_prep(
    df: DataFrame,
    cols_to_remove: Sequence[str] = (),
    prop_required_column: float = 0.5,
    prop_required_row: float = 0.75,
) -> DataFrame:
    """Drop named columns, then sparse columns, then sparse rows (key excluded)."""
    kept = remove_columns(df, cols_to_remove)
    return clean.handle_missing_values(kept, prop_required_column, prop_required_row, key=[KEY])


def trim(df: DataFrame) -> DataFrame:
    """Sequential 1.5-IQR trim on age, then income, then spending score."""
    trimmed, _ = clean.remove_outliers(df, MEASURES, k=1.5)
    return trimmed.drop(*[c for c in trimmed.columns if c.endswith("_outliers")])


def distances(df: DataFrame) -> DataFrame:
    return clean.outlier_distances(df, numeric_columns(df, exclude=[KEY]), KEY, k=1.5)


def split(df: DataFrame) -> DataFrame:
    return features.train_validate_test_split(df, KEY, SPLIT_SEED)


def prepare(df: DataFrame) -> DataFrame:
    """Clean, trim, split 56/24/20, encode gender and min-max scale the
    measures, with scale statistics fitted on train."""
    prepped = trim(data_prep(df))
    parts = split(prepped)
    normalised = parts.withColumn("_gender", F.lower(F.trim(F.col("gender"))))
    train = normalised.where(F.col("split") == "train")
    seen = features.fit_one_hot(train, "_gender", drop_first=False).levels
    # Men have an indicator also if none is in train; the other levels' are not delivered.
    encoded = features.OneHotModel("_gender", sorted({*seen, "male"})).transform(normalised)
    scaler = features.fit_min_max(train, MEASURES)
    return encoded.select(
        KEY,
        "split",
        F.col("_gender_male").alias("gender_male"),
        *[scaler.expr(encoded, c).alias(c) for c in MEASURES],
    )


def with_segment_features(df: DataFrame, feats: Sequence[str]) -> DataFrame:
    return df.where(reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in feats]))


def segment(df: DataFrame, k: int = 3) -> DataFrame:
    """Standardise income and spending score, cluster, label and profile."""
    used = with_segment_features(df, SEGMENT_FEATURES)
    scaler = features.fit_standard(used, SEGMENT_FEATURES)
    scaled = scaler.transform(used, suffix="_scaled")
    names = [f"{c}_scaled" for c in SEGMENT_FEATURES]
    model = cluster.fit_kmeans(scaled, names, k, KEY, seed=KMEANS_SEED)
    labelled = model.transform(scaled, "_c")
    means = labelled.groupBy("_c").agg(
        F.avg("annual_income").alias("cluster_mean_income"), F.avg("spending_score").alias("cluster_mean_score")
    )
    # One row per cluster: bounded by k.
    return labelled.join(F.broadcast(means), "_c", "inner").select(
        KEY, *names, prefixed_label("cluster_", F.col("_c")).alias("cluster"), "cluster_mean_income", "cluster_mean_score"
    )


def segment_profile(df: DataFrame, k: int = 3) -> DataFrame:
    """Per segment: size, centre in standardised units and mean income and
    spending score in original units."""
    used = with_segment_features(df, SEGMENT_FEATURES)
    scaled = features.fit_standard(used, SEGMENT_FEATURES).transform(used, suffix="_scaled")
    names = [f"{c}_scaled" for c in SEGMENT_FEATURES]
    model = cluster.fit_kmeans(scaled, names, k, KEY, seed=KMEANS_SEED)
    return (
        model.transform(scaled, "_c")
        .groupBy("_c")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            *[F.avg(n).alias(f"{c}_centre") for c, n in zip(SEGMENT_FEATURES, names)],
            *[F.avg(c).alias(f"{c}_mean") for c in SEGMENT_FEATURES],
        )
        .select(
            prefixed_label("cluster_", F.col("_c")).alias("cluster"),
            "num_rows",
            *[f"{c}_centre" for c in SEGMENT_FEATURES],
            *[f"{c}_mean" for c in SEGMENT_FEATURES],
        )
    )


def elbow(df: DataFrame, ks: Sequence[int] = tuple(range(2, 12))) -> DataFrame:
    used = with_segment_features(df, SEGMENT_FEATURES)
    scaled = features.fit_standard(used, SEGMENT_FEATURES).transform(used, suffix="_scaled")
    names = [f"{c}_scaled" for c in SEGMENT_FEATURES]
    models = cluster.fit_kmeans_many(scaled, names, ks, KEY, seed=KMEANS_SEED)
    rows = [(int(k), float(models[k].inertia)) for k in ks]
    return df.sparkSession.createDataFrame(rows, "k int, inertia double")


def assign_holdout(split_df: DataFrame, k: int = 3) -> DataFrame:
    """Fit scaling and segments on train only, then assign every part."""
    used = with_segment_features(split_df, SEGMENT_FEATURES)
    train = used.where(F.col("split") == "train")
    scaler = features.fit_standard(train, SEGMENT_FEATURES)
    names = [f"{c}_scaled" for c in SEGMENT_FEATURES]
    model = cluster.fit_kmeans(scaler.transform(train, suffix="_scaled"), names, k, KEY, seed=KMEANS_SEED)
    scaled = scaler.transform(used, suffix="_scaled")
    return model.transform(scaled, "cluster").select(KEY, "split", F.col("cluster").cast("int"))


def summarize(df: DataFrame, key: str = KEY, n: int = 3) -> dict[str, DataFrame]:
    """The profile bundle of a table, each part as its own frame."""
    data_cols = [c for c in df.columns if c != key]
    numeric = numeric_columns(df, exclude=[key])
    text = [c for c in data_cols if c not in numeric]
    parts = {
        "head": first_rows(df, key, n),
        "info": profile.column_info(df, exclude=[key]),
        "describe": profile.describe(df, numeric),
        "nulls_by_column": profile.nulls_by_column(df, data_cols),
        "nulls_by_row": profile.nulls_by_row(df, data_cols),
        "binned_counts": profile.binned_counts(df, numeric),
        "histograms": profile.histograms(df, numeric),
    }
    for c in text:
        parts[f"value_counts_{c}"] = profile.value_counts(df, c)
    return parts


def summary_table(parts: dict[str, DataFrame]) -> DataFrame:
    """All parts of ``summarize`` as one long frame of
    ``(section, row_number, field, value)`` with values as text."""
    frames = []
    for section, frame in parts.items():
        cells = F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in frame.columns])
        )
        ordered = frame.withColumn("_row", F.monotonically_increasing_id())
        frames.append(
            ordered.select(F.lit(section).alias("section"), F.col("_row").alias("row_id"), cells.alias("_c")).select(
                "section", "row_id", "_c.field", "_c.value"
            )
        )
    return reduce(DataFrame.unionByName, frames)


# ------------------------------------------------------ jobs over a folder


def load_customers_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_customers(spark, base_dir)


def data_prep_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return data_prep(load_customers(spark, base_dir))


def trim_customer_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return trim(customers(spark, base_dir))


def customer_outlier_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    return distances(customers(spark, base_dir))


def outlier_summary_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    dist = distances(customers(spark, base_dir))
    return clean.positive_summary(dist, [c for c in dist.columns if c != KEY])


def encode_gender_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    df = load_customers(spark, base_dir)
    return features.fit_one_hot(df, "gender").transform(df)


def binned_counts_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.binned_counts(load_customers(spark, base_dir), list(MEASURES))


def summarize_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary_table(summarize(load_customers(spark, base_dir)))


def split_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return split(customers(spark, base_dir))


def prepare_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare(customers(spark, base_dir))


def segment_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment(customers(spark, base_dir))


def segment_customers_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_profile(customers(spark, base_dir))


def elbow_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return elbow(customers(spark, base_dir))


def assign_customer_segments_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    return assign_holdout(split(customers(spark, base_dir)))
