"""Flower measurements: standardise, cluster, compare fits, chart data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.expressions import prefixed_label
from tabprep.operators import cluster, features
from tabprep.operators.relational import sample_rows
from tabprep.plans.customers import with_segment_features
from tabprep.sources.delimited import read_by_position
from tabprep.sources.schemas import FLOWERS
from tabprep.sources.tables import read_table

KEY = "flower_id"
FEATURES = ("sepal_width", "petal_width")
THREE_FEATURES = ("sepal_width", "petal_length", "petal_width")
RAW_COMPARISON = ("sepal_length", "petal_width")
KMEANS_SEED = 123


def load_flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flowers")


def load_export(spark: SparkSession, path: str) -> DataFrame:
    """Flowers from another program's text export: six columns in our order, under any names."""
    return read_by_position(spark, path, FLOWERS)


def standardised(df: DataFrame, feats: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Rows with every feature present, standardised with the population
    deviation over those rows, as ``<feature>_scaled`` columns."""
    used = with_segment_features(df, feats)
    scaled = features.fit_standard(used, feats).transform(used, suffix="_scaled")
    return scaled, [f"{c}_scaled" for c in feats]


def segment(df: DataFrame, feats: Sequence[str] = FEATURES, k: int = 3):
    """Fit and labels: the fitted model and one labelled row per used flower."""
    scaled, names = standardised(df, feats)
    model = cluster.fit_kmeans(scaled, names, k, KEY, seed=KMEANS_SEED)
    labelled = model.transform(scaled, "_c")
    return model, labelled.select(KEY, *feats, *names, "_c")


def labelled_output(labelled: DataFrame, names: list[str]) -> DataFrame:
    return labelled.select(KEY, *names, prefixed_label("cluster_", F.col("_c")).alias("cluster"))


def profile_clusters(labelled: DataFrame, feats: Sequence[str]) -> DataFrame:
    """Per cluster: size, centre in standardised units (the members' mean)
    and mean measurements in original units."""
    names = [f"{c}_scaled" for c in feats]
    return labelled.groupBy("_c").agg(
        F.count(F.lit(1)).alias("num_rows"),
        *[F.avg(n).alias(f"{c}_centre") for c, n in zip(feats, names)],
        *[F.avg(c).alias(f"{c}_mean") for c in feats],
    ).select(prefixed_label("cluster_", F.col("_c")).alias("cluster"), *[c for c in ["num_rows"]],
             *[f"{c}_centre" for c in feats], *[f"{c}_mean" for c in feats])


def elbow(df: DataFrame, ks: Sequence[int] = tuple(range(2, 12))) -> DataFrame:
    scaled, names = standardised(df, FEATURES)
    models = cluster.fit_kmeans_many(scaled, names, ks, KEY, seed=KMEANS_SEED)
    rows = [(int(k), float(models[k].inertia)) for k in ks]
    return df.sparkSession.createDataFrame(rows, "k int, inertia double")


def multi_k(df: DataFrame, ks: Sequence[int] = (2, 3, 4, 5)) -> DataFrame:
    """Each flower's cluster under separate fits for each k, one row per (flower, k)."""
    scaled, names = standardised(df, FEATURES)
    models = cluster.fit_kmeans_many(scaled, names, ks, KEY, seed=KMEANS_SEED)
    per_k = F.array(*[F.struct(F.lit(k).alias("k"), models[k].assign().alias("cluster")) for k in ks])
    return scaled.select(KEY, F.explode(per_k).alias("_a")).select(
        KEY, F.col("_a.k").cast("int").alias("k"), F.col("_a.cluster").cast("int").alias("cluster")
    )


def scaling_comparison(df: DataFrame, feats: Sequence[str] = RAW_COMPARISON, k: int = 3) -> DataFrame:
    """Contingency counts between a raw-unit fit and a standardised fit."""
    scaled, names = standardised(df, feats)
    raw_model = cluster.fit_kmeans(scaled, list(feats), k, KEY, seed=KMEANS_SEED)
    scaled_model = cluster.fit_kmeans(scaled, names, k, KEY, seed=KMEANS_SEED)
    return (
        scaled.select(raw_model.assign().alias("raw_cluster"), scaled_model.assign().alias("scaled_cluster"))
        .groupBy("raw_cluster", "scaled_cluster")
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .select(F.col("raw_cluster").cast("int"), F.col("scaled_cluster").cast("int"), "num_rows")
    )


def fixed_start(df: DataFrame, k: int = 3) -> DataFrame:
    """Lloyd iterations from the standardised values of the k used flowers
    with the smallest ids; returns each flower's cluster and the rounds run."""
    scaled, names = standardised(df, FEATURES)
    start = [[float(r[n]) for n in names] for r in scaled.orderBy(KEY).limit(k).collect()]
    model = cluster.fit_kmeans_from(scaled, names, start, max_iter=300)
    return model.transform(scaled, "cluster").select(
        KEY, F.col("cluster").cast("int"), F.lit(model.iterations).cast("int").alias("rounds")
    )


def overlay(df: DataFrame, seed: int = KMEANS_SEED, n: int = 15) -> DataFrame:
    """A seeded sample of labelled flowers plus the cluster centres."""
    model, labelled = segment(df)
    names = [f"{c}_scaled" for c in FEATURES]
    points = sample_rows(labelled, n, seed, KEY).select(
        F.lit("point").alias("kind"),
        F.col(KEY),
        F.col(names[0]).alias("x"),
        F.col(names[1]).alias("y"),
        prefixed_label("cluster_", F.col("_c")).alias("cluster"),
    )
    centres = profile_clusters(labelled, FEATURES).select(
        F.lit("centre").alias("kind"),
        F.lit(None).cast("bigint").alias(KEY),
        F.col(f"{FEATURES[0]}_centre").alias("x"),
        F.col(f"{FEATURES[1]}_centre").alias("y"),
        "cluster",
    )
    return points.unionByName(centres)


def petal_grid(df: DataFrame, bins: int = 10) -> DataFrame:
    """Joint distribution of petal length and width per species as grid counts."""
    from tabprep.operators.chartdata import grid_counts

    used = with_segment_features(df, ("petal_length", "petal_width"))
    return grid_counts(used, "petal_length", "petal_width", [F.col("species")], bins)


# ------------------------------------------------------ jobs over a folder


def segment_flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    _, labelled = segment(load_flowers(spark, base_dir))
    return labelled_output(labelled, [f"{c}_scaled" for c in FEATURES])


def segment_flowers_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    _, labelled = segment(load_flowers(spark, base_dir))
    return profile_clusters(labelled, FEATURES)


def segment_flowers_three_features(spark: SparkSession, base_dir: str) -> DataFrame:
    _, labelled = segment(load_flowers(spark, base_dir), THREE_FEATURES)
    return labelled_output(labelled, [f"{c}_scaled" for c in THREE_FEATURES])


def elbow_flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    return elbow(load_flowers(spark, base_dir))


def multi_k_flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    return multi_k(load_flowers(spark, base_dir))


def scaling_comparison_flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    return scaling_comparison(load_flowers(spark, base_dir))


def kmeans_fixed_start_flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    return fixed_start(load_flowers(spark, base_dir))


def cluster_overlay_flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    return overlay(load_flowers(spark, base_dir))


def sample_flowers(spark: SparkSession, base_dir: str, n: int = 15, seed: int = KMEANS_SEED) -> DataFrame:
    return sample_rows(load_flowers(spark, base_dir), n, seed, KEY)


def petal_grid_by_species(spark: SparkSession, base_dir: str) -> DataFrame:
    return petal_grid(load_flowers(spark, base_dir))
