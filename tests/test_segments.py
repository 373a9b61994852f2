"""Segments, elbow values and approximate quantiles of the stored tables, against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabprep.operators import cluster, features
from tabprep.plans import customers, flowers, properties


def standardised(x):
    spread = x.std(0)
    return (x - x.mean(0)) / np.where(spread == 0, 1, spread)


def least(points, k, starts=20):
    """The best fit of several random starts: sum of squares and each point's cluster, centres ascending."""
    fits = [cluster._local_lloyd(points, cluster._kmeans_pp(points, k, np.random.default_rng([77, k, s]))) for s in range(starts)]
    centres, total = min(fits, key=lambda fit: fit[1])
    return total, cluster._nearest(points, np.array(sorted(centres.tolist())))[0]


def assert_good_fit(points, labels, k):
    """Each point is in its nearest centre's cluster, numbers ascend, and no start does clearly better."""
    assert set(labels) == set(range(k))
    centres = np.array([points[labels == j].mean(0) for j in range(k)])
    assert centres.tolist() == sorted(centres.tolist())
    dist = ((points[:, None] - centres) ** 2).sum(-1)
    own = dist[np.arange(len(points)), labels]
    assert (own <= dist.min(1) + 1e-9).all()
    assert own.sum() <= 1.01 * least(points, k)[0]


def number(labels: pd.Series) -> np.ndarray:
    return labels.str.removeprefix("cluster_").astype(int).to_numpy()


@pytest.fixture(scope="module")
def stored_flowers(spark, sf_mid):
    return flowers.load_flowers(spark, sf_mid).toPandas().set_index("flower_id")


@pytest.fixture(scope="module")
def stored_customers(spark, sf_mid):
    return customers.customers(spark, sf_mid).toPandas().set_index("customer_id")


@pytest.mark.parametrize(
    "job, names",
    [(flowers.segment_flowers, flowers.FEATURES), (flowers.segment_flowers_three_features, flowers.THREE_FEATURES)],
)
def test_flower_segments(spark, sf_mid, stored_flowers, job, names):
    got = job(spark, sf_mid).toPandas().set_index("flower_id").sort_index()
    used = stored_flowers[[*names]].dropna().sort_index()
    assert got.index.equals(used.index)
    points = standardised(used.to_numpy(dtype=float))
    assert np.allclose(got[[f"{c}_scaled" for c in names]], points)
    assert_good_fit(points, number(got["cluster"]), 3)


def test_flower_profile_and_overlay_describe_the_segments(spark, sf_mid, stored_flowers):
    labelled = flowers.segment_flowers(spark, sf_mid).toPandas().set_index("flower_id").join(stored_flowers[[*flowers.FEATURES]])
    groups = labelled.groupby("cluster")
    profile = flowers.segment_flowers_profile(spark, sf_mid).toPandas().set_index("cluster").sort_index()
    assert (profile["num_rows"] == groups.size()).all()
    for c in flowers.FEATURES:
        assert np.allclose(profile[f"{c}_centre"], groups[f"{c}_scaled"].mean())
        assert np.allclose(profile[f"{c}_mean"], groups[c].mean())

    shown = flowers.cluster_overlay_flowers(spark, sf_mid).toPandas()
    points, centres = shown[shown["kind"] == "point"], shown[shown["kind"] == "centre"].set_index("cluster").sort_index()
    assert points["flower_id"].nunique() == len(points) == 15 and centres["flower_id"].isna().all()
    rows = labelled.loc[points["flower_id"].astype(int)]
    assert np.allclose(points[["x", "y"]], rows[["sepal_width_scaled", "petal_width_scaled"]])
    assert (points["cluster"].to_numpy() == rows["cluster"].to_numpy()).all()
    assert np.allclose(centres[["x", "y"]], profile[["sepal_width_centre", "petal_width_centre"]])


def test_flower_fits_for_several_k(spark, sf_mid, stored_flowers):
    got = flowers.multi_k_flowers(spark, sf_mid).toPandas()
    points = standardised(stored_flowers[[*flowers.FEATURES]].dropna().sort_index().to_numpy(dtype=float))
    assert set(got["k"]) == {2, 3, 4, 5}
    for k, part in got.groupby("k"):
        assert_good_fit(points, part.sort_values("flower_id")["cluster"].to_numpy(), k)


def test_scaling_comparison_counts_both_fits(spark, sf_mid, stored_flowers):
    raw = stored_flowers[[*flowers.RAW_COMPARISON]].dropna().to_numpy(dtype=float)
    expected = pd.crosstab(least(raw, 3)[1], least(standardised(raw), 3)[1])
    got = {(r.raw_cluster, r.scaled_cluster): r.num_rows for r in flowers.scaling_comparison_flowers(spark, sf_mid).collect()}
    assert got == {(i, j): expected.loc[i, j] for i in expected.index for j in expected.columns if expected.loc[i, j]}


def test_fixed_start_counts_its_rounds(spark, sf_mid, stored_flowers):
    points = standardised(stored_flowers[[*flowers.FEATURES]].dropna().sort_index().to_numpy(dtype=float))
    centres, labels, rounds = points[:3].copy(), None, 0
    while True:
        new, rounds = cluster._nearest(points, centres)[0], rounds + 1
        if labels is not None and (new == labels).all():
            break
        labels = new
        centres = np.array([points[labels == j].mean(0) if (labels == j).any() else centres[j] for j in range(3)])
    got = flowers.kmeans_fixed_start_flowers(spark, sf_mid).toPandas().sort_values("flower_id")
    assert (got["cluster"].to_numpy() == labels).all() and set(got["rounds"]) == {rounds}


def test_customer_segments_and_profile(spark, sf_mid, stored_customers):
    names = [*customers.SEGMENT_FEATURES]
    got = customers.segment_customers(spark, sf_mid).toPandas().set_index("customer_id").sort_index()
    used = stored_customers[names].dropna().sort_index()
    assert got.index.equals(used.index)
    assert_good_fit(standardised(used.to_numpy(dtype=float)), number(got["cluster"]), 3)
    means = used.groupby(got["cluster"]).mean()
    assert np.allclose(got[["cluster_mean_income", "cluster_mean_score"]], means.loc[got["cluster"]])
    profile = customers.segment_customers_profile(spark, sf_mid).toPandas().set_index("cluster").sort_index()
    assert np.allclose(profile[[f"{c}_mean" for c in names]], means)
    assert (profile["num_rows"] == got.groupby("cluster").size()).all()


def test_held_out_customers_use_segments_of_the_training_part(spark, sf_mid, stored_customers):
    got = customers.assign_customer_segments_holdout(spark, sf_mid).toPandas().set_index("customer_id").sort_index()
    used = stored_customers[[*customers.SEGMENT_FEATURES]].dropna().sort_index()
    assert got.index.equals(used.index) and set(got["split"]) == {"train", "validate", "test"}
    values, train = used.to_numpy(dtype=float), (got["split"] == "train").to_numpy()
    points, labels = (values - values[train].mean(0)) / values[train].std(0), got["cluster"].to_numpy()
    assert_good_fit(points[train], labels[train], 3)
    centres = np.array([points[train & (labels == j)].mean(0) for j in range(3)])
    assert (cluster._nearest(points, centres)[0] == labels).all()


@pytest.mark.parametrize("job", ["flowers", "customers"])
def test_elbow_values_are_near_the_least_found(spark, sf_mid, stored_flowers, stored_customers, job):
    table, names, run = {
        "flowers": (stored_flowers, flowers.FEATURES, flowers.elbow_flowers),
        "customers": (stored_customers, customers.SEGMENT_FEATURES, customers.elbow_customers),
    }[job]
    points = standardised(table[[*names]].dropna().to_numpy(dtype=float))
    got = {r.k: r.inertia for r in run(spark, sf_mid).collect()}
    assert set(got) == set(range(2, 12))
    assert all(got[k] <= 1.01 * least(points, k)[0] for k in got)


def test_candidates_find_a_small_remote_group(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") < 3, 1000.0).otherwise(F.col("id") % 7).alias("x"))
    assert cluster.fit_kmeans(rows, ["x"], 2, "id").centres == [[pytest.approx(3.0, abs=0.01)], [1000.0]]


def assert_near_rank(values, found, share):
    """``found`` is one of the sorted values, within a thousandth of the wanted place or next to it."""
    first, last = np.searchsorted(values, found, "left"), np.searchsorted(values, found, "right") - 1
    place, slack = (len(values) - 1) * share, max(0.001 * len(values), 1)
    assert first <= last and first - slack <= place <= last + slack


def test_approximate_quartiles_and_medians_keep_their_rank_bound(spark, sf_mid):
    stored = properties._properties(spark, sf_mid).select("parcelid", "regionidcity", *properties.MEDIAN_COLUMNS).toPandas()
    groups = {city: np.sort(part.dropna()) for city, part in stored.groupby("regionidcity")["taxvaluedollarcnt"]}
    got = properties.approx_tax_value_quartiles_by_city(spark, sf_mid).collect()
    assert {r.regionidcity: r.n for r in got} == {city: len(v) for city, v in groups.items()}
    for r in got:
        for found, share in ((r.q1, 0.25), (r["median"], 0.5), (r.q3, 0.75)) if r.n else ():
            assert_near_rank(groups[r.regionidcity], found, share)

    filled = properties.approx_impute_median_properties(spark, sf_mid).toPandas()
    for c in properties.MEDIAN_COLUMNS:
        present = np.sort(stored[c].dropna())
        counts, before = filled[c].value_counts(), stored[c].value_counts()
        added = counts.sub(before, fill_value=0)
        (fill,) = added[added != 0].index
        assert added[fill] == stored[c].isna().sum()
        assert_near_rank(present, fill, 0.5)


def test_features_of_each_part_leave_out_the_target(spark):
    df = spark.createDataFrame([(i, float(i), -float(i)) for i in range(50)], "id long, size double, logerror double")
    parts = features.features_and_target(features.train_validate_test_split(df, "id"), "id", "logerror")
    assert set(parts) == {f"{kind}_{part}" for kind in "Xy" for part in ("train", "validate", "test")}
    for part, size in features.split_sizes(50).items():
        x, y = parts[f"X_{part}"], parts[f"y_{part}"]
        assert x.columns == ["id", "size"] and y.columns == ["id", "logerror"]
        assert x.count() == size and {r.id for r in x.collect()} == {r.id for r in y.collect()}
