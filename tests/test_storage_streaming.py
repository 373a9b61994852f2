"""Saved tables, delimited text and streaming jobs on small built rows."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabprep.operators.relational import in_year
from tabprep.plans import properties
from tabprep.plans import property_sales as ps
from tabprep.sources.delimited import read_delimited, read_numbered_csv, write_numbered_csv
from tabprep.sources.schemas import PREDICTIONS
from tabprep.sources.store import CommittedTable, cached
from tabprep.streaming import sales as st

from oracle import same_rows


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_cache_hit_never_builds(spark):
    where = os.path.join(scratch(), "t")
    first = cached(spark, where, lambda: spark.range(3).withColumn("v", F.lit(None).cast("double")))
    assert first.count() == 3

    def fail():
        raise AssertionError("a hit must not build")

    again = cached(spark, where, fail)
    assert sorted(r.id for r in again.collect()) == [0, 1, 2]
    assert again.schema["v"].dataType.simpleString() == "double"


def test_uncommitted_folder_is_invisible(spark):
    where = os.path.join(scratch(), "t")
    spark.range(2).write.parquet(os.path.join(where, "data-partial"))
    assert CommittedTable(spark, where).read() is None


def test_delimited_text_round_trip(spark):
    # Made-up text values with awkward characters, for the round trip only.
    rows = [
        (1, "plain", 1.0000000000000002, dt.date(2017, 1, 2)),
        (2, "  padded  ", None, None),
        (3, "", -0.0, dt.date(2017, 12, 31)),
        (4, "   ", 1e-300, dt.date(2016, 2, 29)),
        (5, 'comma, "quote"', 123456789.123456789, dt.date(2017, 6, 1)),
        (6, "Ünïcode ✓", float("inf"), dt.date(2017, 6, 1)),
        (7, None, 2.5, dt.date(2017, 6, 1)),
        (8, "two\nlines", 3.0, dt.date(2017, 6, 1)),
    ]
    df = spark.createDataFrame(rows, "k long, s string, x double, d date")
    path = os.path.join(scratch(), "csv")
    write_numbered_csv(df, path)
    back = read_numbered_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.k) == sorted(df.collect(), key=lambda r: r.k)
    first_lines = [open(os.path.join(path, f)).readline() for f in os.listdir(path) if f.endswith(".csv")]
    assert all(line.startswith('"",k,s,x,d') or line.startswith(",k,s,x,d") for line in first_lines)
    numbers = sorted(int(r[0]) for r in spark.read.option("header", True).option("multiLine", True).csv(path).select(F.col("_c0")).collect())
    assert numbers == list(range(len(rows)))


def _sales(spark, rows):
    return spark.createDataFrame(rows, PREDICTIONS)


def _t(s):
    return dt.datetime.fromisoformat(s)


SALES = [
    # id, parcelid, logerror, transactiondate, loaded_at
    (1, 10, 0.1, dt.date(2017, 3, 1), _t("2017-03-02")),
    (2, 10, 0.2, dt.date(2017, 5, 1), _t("2017-05-02")),
    (3, 11, 0.3, dt.date(2017, 5, 1), _t("2017-05-03")),
    (4, 11, 0.4, dt.date(2017, 5, 1), _t("2017-11-01")),  # same day, greater id, arrives late
    (2, 10, 0.2, dt.date(2017, 5, 1), _t("2017-12-01")),  # a late copy of sale 2
    (5, 12, 0.5, dt.date(2018, 1, 5), _t("2018-01-06")),  # outside 2017
    (6, 12, 0.6, dt.date(2016, 12, 30), _t("2018-02-01")),  # very late, 2016
]


def _land(spark, folder, rows, name):
    _sales(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_upsert_survives_restart(spark):
    base = scratch()
    landing, table, ckpt = (os.path.join(base, n) for n in ("landing", "table", "ckpt"))
    _land(spark, landing, SALES[:3], "a")
    st.start_last_sale_upsert(st.sales_stream(spark, landing + "/*", 1), table, ckpt).awaitTermination()
    _land(spark, landing, SALES[3:], "b")
    st.start_last_sale_upsert(st.sales_stream(spark, landing + "/*", 1), table, ckpt).awaitTermination()
    # A third start with nothing new changes nothing.
    st.start_last_sale_upsert(st.sales_stream(spark, landing + "/*", 1), table, ckpt).awaitTermination()
    got = st.read_last_sales(spark, table).collect()
    expected = ps.last_sales(_sales(spark, SALES).where(in_year("transactiondate", 2017))).collect()
    assert not same_rows(got, expected)
    assert {r.parcelid: r.id for r in got} == {10: 2, 11: 4}


def test_stream_upsert_compacts_parts(spark):
    base = scratch()
    landing, table, ckpt = (os.path.join(base, n) for n in ("landing", "table", "ckpt"))
    for i, row in enumerate(SALES):
        _land(spark, landing, [row], f"p{i}")
    # One file per batch and compaction after every second part.
    st.start_last_sale_upsert(st.sales_stream(spark, landing + "/*", 1), table, ckpt, compact_every=2).awaitTermination()
    assert CommittedTable(spark, table).num_folders() <= 2
    got = st.read_last_sales(spark, table).collect()
    assert {r.parcelid: r.id for r in got} == {10: 2, 11: 4}
    assert len(got) == 2


def test_stream_dedupe_keeps_each_sale_once(spark):
    base = scratch()
    landing, table, ckpt = (os.path.join(base, n) for n in ("landing", "table", "ckpt"))
    _land(spark, landing, SALES[:4], "a")
    st.start_sale_dedupe(st.sales_stream(spark, landing + "/*", 1), table, ckpt).awaitTermination()
    _land(spark, landing, SALES[4:], "b")
    st.start_sale_dedupe(st.sales_stream(spark, landing + "/*", 1), table, ckpt).awaitTermination()
    got = st.read_clean_sales(spark, table)
    assert got.count() == 6 and got.select("id").distinct().count() == 6


def test_stream_monthly_monitor_updates_sale_month(spark):
    base = scratch()
    landing, table, ckpt = (os.path.join(base, n) for n in ("landing", "table", "ckpt"))
    props = spark.createDataFrame([(10, 6037), (11, 6059), (12, None)], "parcelid long, fips int")
    _land(spark, landing, SALES[:3], "a")
    st.start_logerror_by_county_month(st.sales_stream(spark, landing + "/*", 1), props, table, ckpt).awaitTermination()
    _land(spark, landing, SALES[3:], "b")
    st.start_logerror_by_county_month(st.sales_stream(spark, landing + "/*", 1), props, table, ckpt).awaitTermination()
    got = {(r.month, r.fips): (r.num_sales, round(r.mean_logerror, 9)) for r in st.read_logerror_by_county_month(spark, table).collect()}
    assert got == {
        (dt.date(2017, 3, 1), 6037): (1, 0.1),
        (dt.date(2017, 5, 1), 6037): (1, 0.2),
        (dt.date(2017, 5, 1), 6059): (2, 0.35),
    }


def test_merge_is_idempotent_on_test_tables(spark, sf_small):
    where = os.path.join(scratch(), "extract")
    src = ps.SalesSources.load(spark, sf_small)
    cutoff = dt.datetime(2017, 10, 1)
    ps.save_extract_before(src, where, cutoff)
    once = ps.merge_sales_from(src, where, cutoff).collect()
    twice = ps.merge_sales_from(src, where, cutoff).collect()
    assert not same_rows(once, twice)
    full = ps.last_sales_extract(src).collect()
    assert not same_rows(ps.saved_extract(spark, where).collect(), full)


def test_delimited_text_read_with_inferred_types(spark):
    df = spark.createDataFrame([(1, "a", 2.5), (2, None, None), (3, "c", -1.0)], "k long, s string, x double")
    path = os.path.join(scratch(), "csv")
    write_numbered_csv(df, path)
    back = read_delimited(spark, path, index_col=True)
    assert back.columns == ["_row_number", "k", "s", "x"]
    types = dict(back.dtypes)
    assert types["k"] in ("int", "bigint") and types["x"] == "double" and types["_row_number"] in ("int", "bigint")
    assert sorted((r.k, r.s, r.x) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    plain = read_delimited(spark, path)
    assert plain.count() == 3 and len(plain.columns) == 4


def test_half_written_commit_is_passed_over(spark, tmp_path):
    where = f"{tmp_path}/extract"
    os.makedirs(f"{where}/_commits")
    open(f"{where}/_commits/{1:020d}", "w").close()
    assert cached(spark, where, lambda: spark.range(3)).count() == 3
    assert cached(spark, where, None).count() == 3


def test_county_month_stream_goes_on_after_it_died(spark, monkeypatch):
    base = scratch()
    landing, table, ckpt = (os.path.join(base, n) for n in ("landing", "table", "ckpt"))
    props = spark.createDataFrame([(10, 1), (11, 2), (12, None)], "parcelid long, fips int")
    for i in range(0, len(SALES), 2):  # the copies of sale 2 arrive before and after the stop
        _land(spark, landing, SALES[i : i + 2], f"part-{i}")
    publish = CommittedTable.commit

    def dies(self, df):
        if self.num_folders():
            raise RuntimeError("made up: the machine went down while it saved a later batch")
        return publish(self, df)

    monkeypatch.setattr(CommittedTable, "commit", dies)
    start = lambda: st.start_logerror_by_county_month(st.sales_stream(spark, landing + "/*", 1), props, table, ckpt)
    stopped = start()
    with pytest.raises(Exception, match="went down"):
        stopped.awaitTermination()
    assert 0 < st.read_logerror_by_county_month(spark, table).agg(F.sum("num_sales")).first()[0] < 4
    monkeypatch.setattr(CommittedTable, "commit", publish)
    start().awaitTermination()
    got = st.read_logerror_by_county_month(spark, table).collect()
    assert {(r.month, r.fips): r.num_sales for r in got} == {(dt.date(2017, 3, 1), 1): 1, (dt.date(2017, 5, 1), 1): 1, (dt.date(2017, 5, 1), 2): 2}


def test_missing_value_stream_resumes(spark, data_root):
    base = scratch()
    landing, table, ckpt = (os.path.join(base, n) for n in ("landing", "table", "ckpt"))
    stored = spark.read.parquet(os.path.join(data_root, "odd", "properties.parquet"))
    for part in range(3):
        stored.where(F.pmod("parcelid", F.lit(3)) == part).write.parquet(os.path.join(landing, f"part-{part}"))
        st.start_nulls_by_column(st.properties_stream(spark, landing + "/*", 1), table, ckpt).awaitTermination()
        assert st.read_nulls_by_column(spark, table).count() == len(stored.columns)
    got = st.read_nulls_by_column(spark, table).collect()
    assert not same_rows(got, properties.nulls_by_column_properties(spark, os.path.join(data_root, "odd")).collect())
