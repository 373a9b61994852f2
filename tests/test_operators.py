"""Golden cases and invariants of the operators, on small built rows."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.functions.expressions import right_closed_bin
from tabprep.functions.special import f_upper_tail, t_two_sided
from tabprep.operators import clean, cluster, features, stats
from tabprep.operators.quantiles import quantile_values, quantiles_by_group
from tabprep.operators.relational import latest_per_key, remove_columns, rename_columns, sample_rows


def frame(spark, values, name="x", dtype="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id long, {name} {dtype}")


def test_quartiles_interpolate_and_skip_nulls(spark):
    df = frame(spark, [1.0, 2.0, 3.0, 10.0, None, float("nan")])
    assert quantile_values(df, "x", [0.25, 0.5, 0.75]) == [1.75, 2.5, 4.75]


@pytest.mark.parametrize("max_bracket", [500_000, 40])
def test_grouped_quantiles_match_numpy(spark, max_bracket):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in [(1, 1), (2, 2), (3, 7), (4, 3000)]:
        # Many ties in group 4, so brackets meet repeated values.
        vals = rng.integers(0, 40, n).astype(float) if g == 4 else rng.normal(size=n)
        rows += [(g, float(v)) for v in vals]
    rows += [(5, None), (None, 1.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.1, 0.25, 0.5, 0.75, 0.99]
    got = {r.g: r for r in quantiles_by_group(df, "v", probs, ["g"], max_bracket=max_bracket).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    for g in (1, 2, 3, 4):
        vals = [v for k, v in rows if k == g and v is not None]
        for j, p in enumerate(probs):
            assert math.isclose(got[g][f"q{j}"], float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-12)
    assert got[5].n == 0 and got[5].q0 is None


def test_right_closed_bin_labels(spark):
    df = frame(spark, [0.0, 1.0, 2.0, 2.5, 4.0, 5.0, None])
    got = [r[0] for r in df.orderBy("id").select(right_closed_bin(F.col("x"), [0, 2, 4])).collect()]
    assert got == [None, "(0, 2]", "(0, 2]", "(2, 4]", "(2, 4]", None, None]


def test_sparse_column_threshold_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None), (4, None), (5, None)], "k long, x double")
    # round(0.5 x 5) = 2, so a column with 2 values survives.
    assert clean.drop_sparse_columns(df, 0.5, key=["k"]).columns == ["k", "x"]
    report = {r.column_name: r for r in clean.sparse_column_report(df, 0.5).collect()}
    assert report["x"].threshold == 2 and report["x"].kept


def test_sparse_rows_count_only_data_columns(spark):
    df = spark.createDataFrame([(1, 1.0, None, None, 4.0), (2, 1.0, 2.0, 3.0, None)], "k long, a double, b double, c double, d double")
    kept = clean.drop_sparse_rows(df, 0.75, key=["k"])
    assert [r.k for r in kept.collect()] == [2]


def test_median_and_mode_fill(spark):
    df = frame(spark, [1.0, 2.0, 3.0, 10.0, None])
    assert clean.fit_median(df, ["x"]).values["x"] == 2.5
    modes = frame(spark, [3.0, 3.0, 1.0, 1.0, 2.0, None])
    filled = clean.fit_most_frequent(modes, ["x"]).transform(modes)
    assert filled.where("id = 5").first().x == 1.0


def test_sequential_trim_golden(spark):
    df = frame(spark, [1.0, 2.0, 3.0, 4.0, 7.0, None])
    out, fences = clean.remove_outliers(df, ["x"])
    assert (fences[0].lower, fences[0].upper) == (-1.0, 7.0)
    assert sorted(r.x for r in out.collect()) == [1.0, 2.0, 3.0, 4.0]
    constant = frame(spark, [5.0, 5.0, 5.0, 5.0])
    assert clean.remove_outliers(constant, ["x"])[0].count() == 0


def test_sequential_trim_differs_from_simultaneous(spark):
    rng = np.random.default_rng(3)
    a = rng.standard_cauchy(400)
    b = rng.standard_cauchy(400) * 3
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(zip(a, b))], "id long, a double, b double")
    out, _ = clean.remove_outliers(df, ["a", "b"])

    def fence(v):
        q1, q3 = np.quantile(v, [0.25, 0.75])
        return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)

    lo, hi = fence(a)
    keep = (a > lo) & (a < hi)
    lo2, hi2 = fence(b[keep])
    keep2 = keep & (b > lo2) & (b < hi2)
    assert out.count() == int(keep2.sum())


def test_outlier_distances_golden(spark):
    df = frame(spark, [-20.0, 1.0, 2.0, 3.0, 4.0, 5.0, 30.0, None])
    out = {r.id: r for r in clean.outlier_distances(df, ["x"], "id").collect()}
    assert out[6].x_upper_outliers == 21.0 and out[0].x_lower_outliers == 17.0
    assert out[7].x_upper_outliers is None and out[7].x_lower_outliers is None
    assert out[3].x_upper_outliers == 0.0 and out[3].x_lower_outliers == 0.0


def test_remove_columns_rejects_unknown(spark):
    with pytest.raises(ValueError):
        remove_columns(frame(spark, [1.0]), ["nope"])


@pytest.mark.parametrize("n,expected", [(11, (5, 3, 3)), (200, (112, 48, 40)), (1500, (840, 360, 300))])
def test_split_sizes(n, expected):
    sizes = features.split_sizes(n)
    assert (sizes["train"], sizes["validate"], sizes["test"]) == expected


def test_split_matches_brute_force_and_ignores_partitioning(spark):
    keys = list(range(1000, 1400)) + [7, 99999999999]
    df = spark.createDataFrame([(k, float(k)) for k in keys], "key long, v double")
    ranked = sorted(keys, key=lambda k: (hashlib.md5(f"1234:{k}".encode()).hexdigest(), k))
    sizes = features.split_sizes(len(keys))
    expected = {}
    for i, k in enumerate(ranked):
        expected[k] = "test" if i < sizes["test"] else "validate" if i < sizes["test"] + sizes["validate"] else "train"
    for frame_ in (df, df.repartition(7), df.coalesce(1)):
        got = {r.key: r.split for r in features.train_validate_test_split(frame_, "key").collect()}
        assert got == expected


def test_split_refines_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(features, "_COLLECT_LIMIT", 2)
    keys = list(range(300))
    df = spark.createDataFrame([(k,) for k in keys], "key long")
    ranked = sorted(keys, key=lambda k: (hashlib.md5(f"9:{k}".encode()).hexdigest(), k))
    got = {r.key: r.split for r in features.train_validate_test_split(df, "key", seed="9:").collect()}
    assert [k for k in ranked if got[k] == "test"] == ranked[: features.split_sizes(300)["test"]]


def test_one_hot_drops_first_level_and_zero_for_null(spark):
    df = spark.createDataFrame([(1, "M"), (2, "F"), (3, None)], "id long, g string")
    enc = features.fit_one_hot(df, "g")
    out = enc.transform(df).orderBy("id")
    assert out.columns == ["id", "g_M"] and [r.g_M for r in out.collect()] == [1, 0, 0]


def test_min_max_fitted_on_train(spark):
    train = frame(spark, [0.0, 10.0])
    test = frame(spark, [15.0])
    scaler = features.fit_min_max(train, ["x"])
    assert scaler.transform(test).first().x == 1.5
    const = frame(spark, [7.0, 7.0])
    assert [r.x for r in features.fit_min_max(const, ["x"]).transform(const).collect()] == [0.0, 0.0]


def test_standard_scale_uses_population_deviation(spark):
    df = frame(spark, [1.0, 2.0, 3.0, 10.0])
    got = [r.x for r in features.fit_standard(df, ["x"]).transform(df).orderBy("id").collect()]
    assert np.allclose(got, [-0.848528, -0.565685, -0.282843, 1.697056], atol=1e-6)


def test_levene_and_welch_golden(spark):
    a = [1.0, 2.0, 3.0, 4.0, 5.0]
    b = [2.0, 4.0, 6.0, 8.0, 10.0, 12.0]
    df = spark.createDataFrame([("a", x) for x in a] + [("b", x) for x in b] + [("c", 100.0), ("a", None)], "g string, x double")
    r = stats.compare_cohorts(df, "x", F.col("g") == "a", F.col("g") == "b", "A", "B").first()
    assert math.isclose(r.levene_w, 4.230174, rel_tol=1e-6)
    assert math.isclose(r.levene_p, 0.069848, rel_tol=1e-4)
    assert math.isclose(r.welch_t, -2.376354, rel_tol=1e-6)
    assert math.isclose(r.welch_df, 6.972256, rel_tol=1e-6)
    assert math.isclose(r.welch_p, 0.049284, rel_tol=1e-4)
    assert r.means_differ and not r.variances_differ
    lev = stats.levene_test(df.where("g in ('a', 'b')"), "x", "g").first()
    assert lev.num_groups == 2 and math.isclose(lev.levene_w, 4.230174, rel_tol=1e-6)


def test_small_cohort_gives_null_tests(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 3.0)], "g string, x double")
    r = stats.compare_cohorts(df, "x", F.col("g") == "a", F.col("g") == "b", "a", "b").first()
    assert r.welch_t is None and r.levene_w is None and not r.means_differ and not r.variances_differ


def test_p_values_against_known_tails():
    # F(1, 10) at 4.964603 has upper tail 0.05; t(10) at 2.228139 two-sided 0.05.
    assert math.isclose(f_upper_tail(4.964603, 1, 10), 0.05, rel_tol=1e-5)
    assert math.isclose(t_two_sided(2.228139, 10), 0.05, rel_tol=1e-5)
    assert math.isclose(t_two_sided(0.0, 5), 1.0)


def test_kmeans_fixed_start_golden(spark):
    pts = spark.createDataFrame([(0, 0.0, 0.0), (1, 0.0, 2.0), (2, 10.0, 0.0), (3, 10.0, 2.0)], "id long, x double, y double")
    model = cluster.fit_kmeans_from(pts, ["x", "y"], [[0.0, 0.0], [10.0, 0.0]])
    assert model.centres == [[0.0, 1.0], [10.0, 1.0]] and model.inertia == 4.0
    fit = cluster.fit_kmeans(pts, ["x", "y"], 2, "id")
    assert fit.centres == [[0.0, 1.0], [10.0, 1.0]] and math.isclose(fit.inertia, 4.0)


def _brute_best(points, k, starts=20):
    best = math.inf
    for s in range(starts):
        rng = np.random.default_rng(1000 + s)
        c, inertia = cluster._local_lloyd(points, cluster._kmeans_pp(points, k, rng))
        best = min(best, inertia)
    return best


@pytest.mark.parametrize("k", [2, 3, 5])
def test_kmeans_fit_is_an_accepted_local_optimum(spark, k):
    rng = np.random.default_rng(k)
    blobs = np.concatenate([rng.normal(loc, 0.6, size=(150, 2)) for loc in ([0, 0], [4, 1], [1, 5], [6, 6])])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(blobs)], "id long, x double, y double")
    model = cluster.fit_kmeans(df, ["x", "y"], k, "id")
    c = np.array(model.centres)
    d2 = ((blobs[:, None, :] - c[None]) ** 2).sum(-1)
    a = d2.argmin(1)
    assert len(set(a)) == k
    for j in range(k):
        assert np.allclose(blobs[a == j].mean(0), c[j], rtol=1e-6, atol=1e-9)
    assert model.inertia <= 1.01 * _brute_best(blobs, k)
    assert [list(x) for x in sorted(c.tolist())] == model.centres
    labels = np.array([r.cluster for r in model.transform(df).orderBy("id").collect()])
    assert (labels == a).all()


def test_latest_per_key_matches_brute_force(spark):
    rows = [(1, 10, "2017-01-02", 0.1), (1, 11, "2017-01-02", 0.2), (1, 9, "2017-03-01", 0.3), (2, 5, "2016-01-01", 0.4), (2, 5, "2016-01-01", 0.4)]
    df = spark.createDataFrame(rows, "k long, id long, d string, v double").withColumn("d", F.to_date("d"))
    got = {r.k: (r.id, r.v) for r in latest_per_key(df, "k", ["d", "id"], ["v"]).collect()}
    assert got == {1: (9, 0.3), 2: (5, 0.4)}


def test_sample_is_exact_and_repeatable(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(200)], "id long, v double")
    a = sorted(r.id for r in sample_rows(df, 15, 7, "id").collect())
    b = sorted(r.id for r in sample_rows(df.repartition(5), 15, 7, "id").collect())
    assert a == b and len(set(a)) == 15
    assert sample_rows(df.limit(4), 15, 7, "id").count() == 4


def test_rename_columns_by_position_and_mapping(spark):
    df = spark.createDataFrame([(1, 2.0)], "a long, b double")
    assert rename_columns(df, ["x", "y"]).columns == ["x", "y"]
    assert rename_columns(df, {"b": "score"}).columns == ["a", "score"]
    with pytest.raises(ValueError):
        rename_columns(df, ["only_one"])
    with pytest.raises(ValueError):
        rename_columns(df, {"nope": "z"})


def test_one_hot_names_differ_beyond_case(spark, tmp_path):
    df = spark.createDataFrame([("Female",), ("female",), ("MALE",), ("Male",), (None,)], "gender string")
    out = features.fit_one_hot(df, "gender").transform(df)
    out.write.parquet(f"{tmp_path}/encoded")
    assert out.columns == ["gender_MALE", "gender_Male_2", "gender_female"]
    assert sorted(map(tuple, out.collect())) == [(0, 0, 0), (0, 0, 0), (0, 0, 1), (0, 1, 0), (1, 0, 0)]


def test_trimming_goes_on_after_the_table_is_empty(spark):
    df = spark.createDataFrame([(i, 1.0, float(i)) for i in range(20)], "id long, same double, other double")
    trimmed, fences = clean.remove_outliers(df, ["same", "other"])
    assert trimmed.count() == 0 and fences[1].lower is None
    assert clean.outlier_distances(df.limit(0), ["same", "other"], "id").count() == 0


def test_both_quantile_paths_agree_to_the_last_digit(spark):
    rng = random.Random(9)
    rows = [(g, rng.choice([rng.gauss(0, 1), 0.3])) for g in range(20) for _ in range(rng.randint(1, 300))]
    df = spark.createDataFrame(rows, "g int, v double")
    small, large = (sorted(map(tuple, quantiles_by_group(df, "v", [0.1, 0.25, 0.9], ["g"], max_bracket=m).collect())) for m in (500_000, 10))
    assert small == large
