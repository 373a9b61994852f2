"""Models, correlations and tests on prepared sales against NumPy."""

import datetime as dt
import math
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.functions.special import f_upper_tail, t_two_sided
from tabprep.operators import regression, stats
from tabprep.operators.relational import link_coverage
from tabprep.plans import property_sales as ps
from tabprep.plans import sales_models as models
from tabprep.sources.delimited import read_by_position
from tabprep.sources.schemas import FLOWERS, PREDICTIONS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base_dir(request, data_root):
    return os.path.join(data_root, request.param)


def made_up(n=400, seed=3):
    rng = np.random.default_rng(seed)
    a, b = rng.normal(50_000, 9_000, n), rng.normal(2, 1, n)
    return a, b, 1e-6 * a - 0.3 * b + 5 + rng.normal(0, 0.1, n)


def test_least_squares_matches_numpy(spark):
    a, b, y = made_up()
    rows = [(float(x), float(z), float(t)) for x, z, t in zip(a, b, y)]
    df = spark.createDataFrame([*rows, (None, 1.0, 1.0), (1.0, float("nan"), 1.0), (1.0, 1.0, None)], "a double, b double, y double")
    model = regression.fit_least_squares(df, ["a", "b"], "y")
    want = np.linalg.lstsq(np.c_[np.ones(len(a)), a, b], y, rcond=None)[0]
    assert np.allclose([model.intercept, *model.coefficients.values()], want, rtol=1e-8)
    assert df.select(model.predict(df).alias("p")).where("p is null").count() == 2


def test_least_squares_with_dependent_features(spark):
    a, b, y = made_up()
    rows = [(float(x), float(z), float(2 * x - 3 * z), 7.0, float(t)) for x, z, t in zip(a, b, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, same double, y double")
    model = regression.fit_least_squares(df, ["a", "b", "c", "same"], "y")
    design = np.c_[np.ones(len(a)), a, b]
    want = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    got = [r.p for r in df.select(model.predict(df).alias("p")).collect()]
    assert np.allclose(got, want, atol=1e-7)


def test_least_squares_without_rows(spark):
    df = spark.createDataFrame([(1.0, None)], "a double, y double")
    model = regression.fit_least_squares(df, ["a"], "y")
    assert df.select(model.predict(df).alias("p")).first().p is None
    row = regression.errors_by_part({"test": df.fillna(1.0)}, "y", model).first()
    assert (row.split, row.num_rows, row.rmse, row.baseline_rmse) == ("test", 1, None, None)


def test_model_errors_follow_from_the_split_rows(spark, base_dir):
    rows = ps.split_prepared_sales(spark, base_dir).toPandas()
    train = rows[rows.split == "train"]
    levels = sorted(train.fips.dropna().unique())[1:]
    design = lambda df: np.c_[np.ones(len(df)), df[list(models.MODEL_FEATURES)], np.stack([df.fips == v for v in levels], 1)].astype(float)
    fit = np.linalg.lstsq(design(train), train.logerror, rcond=None)[0]
    got = {r.split: r for r in models.evaluate_logerror_model(spark, base_dir).collect()}
    for name, part in rows.groupby("split"):
        error = lambda p: math.sqrt(((part.logerror - p) ** 2).mean())
        assert got[name].num_rows == len(part)
        assert np.isclose(got[name].rmse, error(design(part) @ fit), rtol=1e-9)
        assert np.isclose(got[name].baseline_rmse, error(train.logerror.mean()), rtol=1e-9)

    # The same homes get the same predictions among all properties.
    scored = models.score_properties_logerror(spark, base_dir).toPandas().set_index("parcelid").predicted_logerror
    assert np.allclose(scored.loc[rows.parcelid], design(rows) @ fit, atol=1e-9)
    homes = spark.read.parquet(f"{base_dir}/properties.parquet").where(F.col("propertylandusetypeid").isin(list(ps.SINGLE_UNIT_CODES))).toPandas()
    assert sorted(scored.index) == sorted(homes.parcelid)
    unknown = homes[list(models.MODEL_FEATURES[:3])].isna().any(axis=1)
    assert {*scored[scored.isna()].index} == {*homes[unknown].parcelid} and unknown.any()


def plain_correlation(x, y, z):
    n = len(x)
    if n < 4 or min(len({*v}) for v in (x, y, z)) < 2:
        return n, None, None, None, None
    r, xz, yz = (np.corrcoef(a, b)[0, 1] for a, b in ((x, y), (x, z), (y, z)))
    partial = (r - xz * yz) / math.sqrt((1 - xz**2) * (1 - yz**2))
    p = lambda c, d: t_two_sided(c * math.sqrt(d / (1 - c * c)), d)
    return n, r, p(r, n - 2), partial, p(partial, n - 3)


def test_correlations_match_numpy(spark, base_dir):
    train = ps.prepared_sales_table(spark, base_dir).train.toPandas()
    got = {r.column_name: tuple(r)[1:] for r in models.correlate_features_logerror(spark, base_dir).collect()}
    assert len(got) == len(models.CORRELATED)
    for c in models.CORRELATED:
        used = train[train[c].notna()]
        want = plain_correlation(used[c].to_numpy(), used.logerror.to_numpy(), used[models.AREA].to_numpy())
        assert got[c][0] == want[0]
        assert all((a is None) == (b is None) and (a is None or np.isclose(a, b, rtol=1e-7, atol=1e-10)) for a, b in zip(got[c][1:], want[1:])), c


def test_known_sales_never_include_later_ones(spark):
    day, hour = (lambda text: dt.date.fromisoformat(text)), (lambda text: dt.datetime.fromisoformat(text))
    sales = [
        (1, 10, 0.1, day("2017-01-01"), hour("2017-01-05T00:00:00")),
        (2, 11, 0.3, day("2017-01-05"), hour("2017-01-06T12:00:00")),  # sale 1 was loaded on that very day
        (3, 10, None, day("2017-01-06"), hour("2017-01-06T13:00:00")),
        (4, 11, 0.5, day("2017-01-07"), hour("2017-01-02T00:00:00")),  # known before its own day, but not to itself
        (4, 11, 0.5, day("2017-01-07"), hour("2017-01-02T00:00:00")),
        (5, 12, 0.7, day("2017-01-07"), hour("2017-01-08T00:00:00")),
        (6, 99, 0.9, day("2017-01-07"), hour("2017-01-01T00:00:00")),
    ]
    df = spark.createDataFrame(sales, PREDICTIONS)
    homes = spark.createDataFrame([(10, 1.0), (11, 1.0), (12, None)], "parcelid long, regionidcity double")
    got = {r.id: (r.num_known, r.mean_known_logerror and round(r.mean_known_logerror, 9)) for r in models.known_city_logerror(df, homes).collect()}
    assert got == {1: (0, None), 2: (1, 0.5), 3: (2, 0.3), 4: (2, 0.2), 5: (0, None), 6: (0, None)}


def test_correlations_of_few_or_constant_values(spark):
    rows = [(1.0, 3.0, None, float(i), float(i % 3)) for i in range(3)] + [(1.0, None, None, 9.0, 0.5), (1.0, None, None, 9.5, 0.1)]
    df = spark.createDataFrame(rows, "same double, few double, none double, y double, z double")
    got = {tuple(r) for r in regression.correlations(df, ["same", "few", "none"], "y", "z").collect()}
    assert got == {("same", 5, *[None] * 4), ("few", 3, *[None] * 4), ("none", 0, *[None] * 4)}
    # A measure that is the target itself has r = 1, for which t is undefined.
    (row,) = regression.correlations(df, ["y"], "y", "z").collect()
    assert row.r == 1 and row.p is None


def plain_welch(groups):
    groups = [g for g in groups if len(g) >= 2]
    n, m, v = (np.array([f(g) for g in groups]) for f in (len, np.mean, lambda g: np.var(g, ddof=1)))
    w, k = n / v, len(groups)
    mean = (w * m).sum() / w.sum()
    h = ((1 - w / w.sum()) ** 2 / (n - 1)).sum()
    f = (w * (m - mean) ** 2).sum() / (k - 1) / (1 + 2 * (k - 2) * h / (k * k - 1))
    df2 = (k * k - 1) / (3 * h)
    return k, int(n.sum()), f, k - 1, df2, f_upper_tail(f, k - 1, df2)


def close(a, b):
    return len(a) == len(b) and all(x == y or np.isclose(x, y, rtol=1e-8) for x, y in zip(a, b))


def test_means_of_several_groups(spark, base_dir):
    rng = np.random.default_rng(5)
    rows = [(g, float(x)) for g in range(6) for x in rng.normal(0.3 * g, 1 + g, 20 + 30 * g)]
    df = spark.createDataFrame([*rows, (None, 1.0), (9, 2.0), (1, None)], "g int, x double")
    row = stats.compare_means(df, "x", "g").first()
    want = plain_welch([[x for h, x in rows if h == g] for g in range(6)])
    assert close(tuple(row)[:6], want) and row.means_differ == (want[5] < 0.05)

    train = ps.prepared_sales_table(spark, base_dir).train.toPandas()
    got = tuple(models.compare_means_three_counties(spark, base_dir).first())
    assert close(got[:6], plain_welch([g.logerror for _, g in train.groupby("fips")]))


def test_means_that_cannot_be_compared(spark):
    df = lambda rows: spark.createDataFrame(rows, "g int, x double")
    nothing = (None, None, None, None, False)
    one = [(1, 1.0), (1, 2.0), (2, 3.0)]
    assert tuple(stats.compare_means(df(one), "x", "g").first()) == (1, 2, *nothing)
    level = [(1, 1.0), (1, 2.0), (2, 3.0), (2, 3.0)]
    assert tuple(stats.compare_means(df(level), "x", "g").first()) == (2, 4, *nothing)
    assert tuple(stats.compare_means(df([]), "x", "g").first()) == (0, 0, *nothing)


@pytest.mark.parametrize("ranges", [2, 64])
def test_distributions_are_compared_at_every_value(spark, ranges):
    rng = np.random.default_rng(ranges)
    rows = [(bool(rng.random() < 0.3), round(rng.normal(), 1), float(rng.random()), None) for _ in range(500)]
    rows = [(s, x + 0.4 * s, y, z) for s, x, y, z in rows] + [(True, float("nan"), None, None), (None, 9.0, 9.0, 9.0)]
    df = spark.createDataFrame(rows, "side boolean, x double, y double, z double")
    got = {r.column_name: tuple(r)[1:] for r in stats.compare_distributions(df, ["x", "y", "z"], "side", ranges=ranges).collect()}
    for i, c in ((1, "x"), (2, "y")):
        a, b = ([r[i] for r in rows if r[0] is side and r[i] is not None and r[i] == r[i]] for side in (True, False))
        ks = max(abs(np.mean(np.array(a) <= v) - np.mean(np.array(b) <= v)) for v in a + b)
        assert got[c][:2] == (len(a), len(b)) and np.isclose(got[c][2], ks)
        assert got[c][3] == (ks > math.sqrt(-math.log(0.025) / 2 * (len(a) + len(b)) / (len(a) * len(b))))
    assert got["x"][3] and got["z"] == (0, 0, None, False)


def test_segments_carry_their_own_test(spark, base_dir):
    train = ps.prepared_sales_table(spark, base_dir).train.toPandas().set_index("parcelid")
    got = models.segment_sales_logerror(spark, base_dir).toPandas().set_index("parcelid")
    assert sorted(got.index) == sorted(train.index) and {*got.cluster} == {0, 1, 2}
    x = train.loc[got.index, list(models.CLUSTERED)].to_numpy()
    x = (x - x.mean(0)) / x.std(0)
    centres = np.stack([x[got.cluster == c].mean(0) for c in range(3)])
    assert centres.tolist() == sorted(centres.tolist())
    assert (((x[:, None] - centres) ** 2).sum(2).argmin(1) == got.cluster).all()
    logerror = train.loc[got.index, "logerror"]
    assert np.allclose(logerror.groupby(got.cluster).transform("mean"), got.cluster_mean_logerror)
    want = plain_welch([g for _, g in logerror.groupby(got.cluster)])
    (test,) = {*zip(got.welch_f, got.welch_p, got.means_differ)}
    assert close(test[:2], (want[2], want[5])) and test[2] == (want[5] < 0.05)


def copied(folder, tmp_path, empty=()):
    where = f"{tmp_path}/tables"
    os.makedirs(where, exist_ok=True)
    for name in ps.SALES_TABLES:
        shutil.copyfile(f"{folder}/{name}.parquet", f"{where}/{name}.parquet") if name not in empty else None
    return where


def test_changed_sources_are_prepared_again(spark, sf_small, tmp_path):
    where = copied(sf_small, tmp_path)
    first = ps.prepared_sales_table(spark, where)
    assert ps.prepared_sales_table(spark, where).rows.inputFiles() == first.rows.inputFiles()
    sales = spark.read.parquet(f"{sf_small}/predictions.parquet").where("transactiondate < '2017-06-01'").toPandas()
    sales.to_parquet(f"{where}/predictions.parquet", coerce_timestamps="us")
    spark.catalog.refreshByPath(where)
    again = ps.prepared_sales_table(spark, where)
    assert 0 < again.rows.count() < first.rows.count()
    assert again.rows.agg(F.max("transactiondate")).first()[0].month < 6


def test_no_sales_at_all(spark, sf_small, tmp_path):
    where = copied(sf_small, tmp_path, empty=["predictions"])
    spark.read.parquet(f"{sf_small}/predictions.parquet").limit(0).write.parquet(f"{where}/predictions.parquet")
    assert [r.num_rows for r in ps.shapes_by_preparation_step(spark, where).collect()] == [0] * 7
    assert models.evaluate_logerror_model(spark, where).collect() == []
    scored = models.score_properties_logerror(spark, where)
    assert scored.count() > 0 == scored.dropna().count()
    assert {tuple(r)[1:] for r in models.correlate_features_logerror(spark, where).collect()} == {(0, *[None] * 4)}
    assert models.compare_means_three_counties(spark, where).first().n_total == 0
    assert models.segment_sales_logerror(spark, where).collect() == []


def test_links_count_rows_and_not_partners(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (7,), (7,), (8,), (None,)], "k int")
    b = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,)], "k int")
    links = [("a", "k", "b"), ("b", "k", "a"), ("none", "k", "a"), ("a", "k", "none")]
    got = {tuple(r) for r in link_coverage({"a": a, "b": b, "none": a.limit(0)}, links).collect()}
    assert got == {
        ("a", "k", "b", 7, 1, 3, 3, 2),
        ("b", "k", "a", 5, 1, 4, 0, 0),
        ("none", "k", "a", 0, 0, 0, 0, 0),
        ("a", "k", "none", 7, 1, 0, 6, 4),
    }


def export(tmp_path, header, *lines):
    (tmp_path / "export.csv").write_text("\n".join([header, *lines]) + "\n")
    return str(tmp_path / "export.csv")


def test_text_is_named_by_position(spark, tmp_path):
    # Made-up rows with awkward species names, to see that text survives.
    path = export(tmp_path, "Id.No,SPECIES, species ,a b,a.b,Species", '1,5.1,,0.30000000000000004,0.2," a, ""B"" é "', '2,,3,4,5,""', "3,1,1,1,1,")
    got = {tuple(r) for r in read_by_position(spark, path, FLOWERS).collect()}
    assert got == {(1, 5.1, None, 0.30000000000000004, 0.2, ' a, "B" é '), (2, None, 3.0, 4.0, 5.0, ""), (3, 1.0, 1.0, 1.0, 1.0, None)}


@pytest.mark.parametrize("width", [5, 7])
def test_text_with_another_number_of_columns_fails(spark, tmp_path, width):
    row = ",".join("1" * width)
    with pytest.raises(ValueError, match=f"{width} columns"):
        read_by_position(spark, export(tmp_path, ",".join("abcdefg"[:width]), row), FLOWERS)
    with pytest.raises(Exception, match="MALFORMED"):
        read_by_position(spark, export(tmp_path, "a,b,c,d,e,f", row), FLOWERS).select("flower_id").collect()
