"""Property sales: acquire the sales extract, prepare it, split it, test it.

The extract joins the assessor's parcel table to each parcel's last sale of
a year and to the descriptions of its seven coded attributes.  Preparation
keeps single-unit homes, trims outliers, removes sparse columns and rows,
drops unusable columns and fills the remaining gaps.  The prepared table is
split 56/24/20 into train, validate and test, and the training part feeds
the cohort comparisons and chart data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.expressions import numeric_columns, right_closed_bin
from tabprep.operators import chartdata, clean, features, profile, stats
from tabprep.operators.relational import (
    attach_lookups,
    filter_in,
    in_year,
    keep_rows_of,
    latest_per_key,
    link_coverage,
    remove_columns,
)
from tabprep.session import materialize, shared_dir_if_named
from tabprep.sources.schemas import CODE_TABLES, PROPERTIES
from tabprep.sources.tables import read_table

# Land-use codes of single-unit homes kept by preparation.
SINGLE_UNIT_CODES = (261, 262, 263, 264, 266, 268, 273, 276)
# Columns trimmed for outliers, in this order.
TRIM_COLUMNS = ("bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet")
# Columns that preparation drops because they duplicate others or are unusable.
DROP_COLUMNS = (
    "id",
    "propertylandusetypeid",
    "heatingorsystemtypeid",
    "calculatedbathnbr",
    "finishedsquarefeet12",
    "fullbathcnt",
    "propertycountylandusecode",
    "propertyzoningdesc",
    "censustractandblock",
    "buildingqualitytypeid",
    "heatingorsystemdesc",
)
# Value columns filled with their median.
MEDIAN_COLUMNS = (
    "lotsizesquarefeet",
    "structuretaxvaluedollarcnt",
    "taxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxamount",
)
# Code-like columns filled with their most frequent value.
MODE_COLUMNS = ("regionidcity", "regionidzip", "yearbuilt")

DESCRIPTION_COLUMNS = tuple(desc for _, desc in CODE_TABLES.values())
PROPERTY_COLUMNS = tuple(PROPERTIES.fieldNames())
EXTRACT_COLUMNS = (*PROPERTY_COLUMNS, "logerror", "transactiondate", *DESCRIPTION_COLUMNS)
SPLIT_SEED = "1234:"
KEY, TARGET = "parcelid", "logerror"
SALES_TABLES = ("properties", "predictions", "unique_properties", *CODE_TABLES)


@dataclass
class SalesSources:
    properties: DataFrame
    predictions: DataFrame
    unique_properties: DataFrame
    code_tables: dict[str, DataFrame]
    # The parcels with both coordinates, filtered at the scan.
    geolocated: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> SalesSources:
        return cls(
            properties=read_table(spark, base_dir, "properties"),
            predictions=read_table(spark, base_dir, "predictions"),
            unique_properties=read_table(spark, base_dir, "unique_properties"),
            code_tables={name: read_table(spark, base_dir, name) for name in CODE_TABLES},
            geolocated=read_table(spark, base_dir, "properties", present=("latitude", "longitude")),
        )

    def lookups(self) -> dict[str, tuple[DataFrame, str, str]]:
        return {name: (self.code_tables[name], code, desc) for name, (code, desc) in CODE_TABLES.items()}


# ---------------------------------------------------------------- acquisition


def _extract(src: SalesSources, sales: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Geolocated parcels joined to one or more chosen sales each."""
    parcels = src.geolocated
    joined = parcels.join(sales, "parcelid", "inner")
    joined = keep_rows_of(joined, src.unique_properties, "parcelid")
    return attach_lookups(joined, src.lookups()).select(*EXTRACT_COLUMNS, *(extra or []))


def sales_in_year(predictions: DataFrame, year: int = 2017) -> DataFrame:
    """Sales dated in one calendar year, as stored, repeats included."""
    return predictions.where(in_year("transactiondate", year))


def last_sales(predictions: DataFrame) -> DataFrame:
    """The whole last sale of each parcel: latest date, ties to the greatest id."""
    return latest_per_key(
        predictions, "parcelid", ["transactiondate", "id"], ["logerror", "loaded_at"]
    ).select("parcelid", "id", "logerror", "transactiondate", "loaded_at")


def last_sales_extract(src: SalesSources, year: int = 2017, keep_sale_id: bool = False) -> DataFrame:
    """Each geolocated parcel sold in ``year`` with its last sale of that year.

    The year filter comes first and is pushed to the scan; the last sale is a
    partial-aggregated max per parcel, so a parcel with many sales never
    forms a hot sort.  ``keep_sale_id`` adds the chosen sale's id as
    ``sale_id``, which an incremental merge needs to break date ties.
    """
    sales = last_sales(sales_in_year(src.predictions, year)).select(
        "parcelid", "logerror", "transactiondate", F.col("id").alias("sale_id")
    )
    extract = _extract(src, sales, extra=["sale_id"] if keep_sale_id else [])
    return extract


def pair_max_extract(src: SalesSources, year: int = 2017) -> DataFrame:
    """Acquisition grouped by (parcel, logerror): each group's latest date,
    kept when that date falls in ``year``.  A parcel can appear several times."""
    groups = src.predictions.groupBy("parcelid", "logerror").agg(F.max("transactiondate").alias("transactiondate"))
    return _extract(src, groups.where(in_year("transactiondate", year)))


def key_max_extract(src: SalesSources, year: int = 2017) -> DataFrame:
    """Acquisition grouped by parcel: the largest logerror and the latest date
    over all its sales (possibly from different sales), kept when that date
    falls in ``year``."""
    groups = src.predictions.groupBy("parcelid").agg(
        F.max("logerror").alias("logerror"), F.max("transactiondate").alias("transactiondate")
    )
    return _extract(src, groups.where(in_year("transactiondate", year)))


def properties_with_lookups(src: SalesSources) -> DataFrame:
    """Every property with its seven code descriptions; no row lost or repeated."""
    return attach_lookups(src.properties, src.lookups()).select(*PROPERTY_COLUMNS, *DESCRIPTION_COLUMNS)


def monthly_logerror(predictions: DataFrame) -> DataFrame:
    """Per transaction month over all sales (each sale once): number of sales,
    mean and mean absolute logerror."""
    sales = predictions.dropDuplicates(["id"])
    return sales.groupBy(F.trunc("transactiondate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("num_sales"),
        F.avg("logerror").alias("mean_logerror"),
        F.avg(F.abs("logerror")).alias("mean_abs_logerror"),
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur more than once, with their count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("num_rows")).where(F.col("num_rows") > 1)


def with_predictions(src: SalesSources, predictions: DataFrame) -> SalesSources:
    return SalesSources(src.properties, predictions, src.unique_properties, src.code_tables, src.geolocated)


# ------------------------------------------------- saved and merged extracts


def cached_extract(spark: SparkSession, base_dir: str, location: str) -> DataFrame:
    """The saved sales extract at ``location``, built and saved on a miss.

    A hit reads only the saved copy, whatever the sources hold now."""
    from tabprep.sources.store import cached

    return cached(spark, location, lambda: last_sales_extract(SalesSources.load(spark, base_dir)))


def export_extract_csv(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write the sales extract as numbered, headered text and read it back."""
    from tabprep.sources.delimited import read_numbered_csv, write_numbered_csv

    extract = last_sales_extract(SalesSources.load(spark, base_dir))
    write_numbered_csv(extract, path)
    return read_numbered_csv(spark, path, extract.schema)


def save_extract_before(src: SalesSources, location: str, cutoff) -> None:
    """First run: the extract from sales loaded before ``cutoff``, saved keyed by parcelid."""
    from tabprep.sources.store import CommittedTable

    early = with_predictions(src, src.predictions.where(F.col("loaded_at") < F.lit(cutoff)))
    table = CommittedTable(src.properties.sparkSession, location)
    table.commit(last_sales_extract(early, keep_sale_id=True))


def merge_sales_from(src: SalesSources, location: str, cutoff, year: int = 2017) -> DataFrame:
    """Later run: upsert sales loaded at or after ``cutoff`` into the saved extract.

    A parcel's row is replaced only when its new sale of ``year`` is later,
    or as late with a greater id; new geolocated parcels are inserted; no row
    is deleted.  Merging the same sales again changes nothing.
    """
    from tabprep.sources.store import CommittedTable

    table = CommittedTable(src.properties.sparkSession, location)
    saved = table.read()
    late = with_predictions(src, src.predictions.where(F.col("loaded_at") >= F.lit(cutoff)))
    candidates = last_sales_extract(late, year, keep_sale_id=True)
    order = ["transactiondate", "sale_id"]
    rest = [c for c in saved.columns if c not in order and c != "parcelid"]
    merged = latest_per_key(saved.unionByName(candidates), "parcelid", order, rest).select(*saved.columns)
    table.commit(merged)
    return table.read()


def saved_extract(spark: SparkSession, location: str) -> DataFrame:
    from tabprep.sources.store import CommittedTable

    return CommittedTable(spark, location).read().select(*EXTRACT_COLUMNS)


# ---------------------------------------------------------------- preparation


class StepCounts:
    """Counts the rows that pass each step while the steps run.

    A step's count arrives with the first job that computes its rows to the
    end, so no step costs a scan of its own.
    """

    def __init__(self):
        self._steps: list[tuple[str, int, Observation]] = []

    def watch(self, df: DataFrame, name: str) -> DataFrame:
        seen = Observation()
        self._steps.append((name, len(df.columns), seen))
        return df.observe(seen, F.count(F.lit(1)).alias("rows"))

    def rows(self) -> list[tuple[int, str, int, int]]:
        """``(step, step_name, num_rows, num_columns)`` of each step, in order."""
        return [(i, name, int(seen.get["rows"]), width) for i, (name, width, seen) in enumerate(self._steps)]


def _unwatched(df: DataFrame, name: str) -> DataFrame:
    return df


@dataclass
class Preparation:
    """What preparation learned from single-unit sales: outlier fences, the
    columns that aren't sparse, and the values that fill gaps."""

    fences: list[clean.Fences]
    columns: list[str]
    fills: clean.FillModel

    def transform(self, single_units: DataFrame, watch=_unwatched) -> DataFrame:
        """Applies the steps; ``watch(df, name)`` sees the rows after each."""
        trimmed = single_units
        for fences in self.fences:
            trimmed = trimmed.where(fences.inside(trimmed))
        dense = watch(watch(trimmed, "outliers_trimmed").select(*self.columns), "sparse_columns_dropped")
        full = watch(clean.drop_sparse_rows(dense, 0.75), "sparse_rows_dropped")
        named = watch(remove_columns(full, DROP_COLUMNS), "named_columns_dropped")
        return watch(self.fills.transform(named), "imputed")


def single_units(extract: DataFrame) -> DataFrame:
    return filter_in(extract, "propertylandusetypeid", SINGLE_UNIT_CODES)


def fit_preparation(base: DataFrame) -> Preparation:
    """Learns the steps of ``prepare`` from single-unit sales, each from the rows present at that step."""
    rows = base.count()
    trimmed, fences = clean.remove_outliers(base, TRIM_COLUMNS, k=1.5, size_bound=rows)
    dense = clean.drop_sparse_columns(trimmed, 0.5)
    reduced = remove_columns(clean.drop_sparse_rows(dense, 0.75), DROP_COLUMNS)
    medians = clean.fit_median(reduced, MEDIAN_COLUMNS, size_bound=rows)
    modes = clean.fit_most_frequent(reduced, MODE_COLUMNS)
    return Preparation(fences, dense.columns, clean.FillModel(medians.values | modes.values))


def prepare(extract: DataFrame) -> DataFrame:
    """Clean the sales extract for modelling.

    1. keep single-unit land uses; 2. trim bathrooms, then bedrooms, then
    finished area at 1.5-IQR fences, each from the rows left by the previous
    trim; 3. drop columns with fewer than half their values; 4. drop rows
    missing more than a quarter of the remaining fields; 5. drop unusable
    columns; 6. fill value columns with medians and code columns with modes.
    Every statistic is learned from the rows present at that step.
    """
    # Every step rescans this input; save it once instead of re-joining.
    base = materialize(single_units(extract))
    return fit_preparation(base).transform(base)


def split(prepared: DataFrame) -> DataFrame:
    """56/24/20 train / validate / test split keyed by parcelid."""
    return features.train_validate_test_split(prepared, KEY, SPLIT_SEED)


@dataclass
class PreparedSales:
    """The prepared, split sales with what preparing them has shown."""

    rows: DataFrame
    #: ``step``, ``step_name``, ``num_rows`` and ``num_columns`` after each step.
    steps: DataFrame
    #: The values that filled gaps, by column.
    fills: clean.FillModel

    def parts(self) -> dict[str, features.LabelledPart]:
        """Train, validate and test, each as features and logerror target."""
        return features.labelled_parts(self.rows, KEY, TARGET)

    @property
    def train(self) -> DataFrame:
        return self.parts()["train"].rows


_STEPS = "step int, step_name string, num_rows bigint, num_columns int, fills map<string, double>"
#: Part of a saved table's name; to be raised when preparation gives other rows.
_PREPARATION_VERSION = 1


def prepared_sales_table(spark: SparkSession, base_dir: str) -> PreparedSales:
    """Acquires, prepares and splits the sales of a folder, once.

    If the session names a shared folder, the result is saved there under a name
    made from the source files' paths, sizes and times of change, and later jobs
    on the same files read it.  Changed files give another name, so they are
    never answered from an old copy.
    """
    from tabprep.sources.store import CommittedTable, files_id

    folder = shared_dir_if_named(spark)
    saved = None
    if folder:
        name = f"{folder}/prepared-sales-{_PREPARATION_VERSION}-{files_id(spark, base_dir, SALES_TABLES)}"
        saved, known = CommittedTable(spark, f"{name}/rows"), CommittedTable(spark, f"{name}/steps")
        if (steps := known.read()) is not None:
            return _prepared(saved.read(), steps)
    counts = StepCounts()
    extract = counts.watch(acquire_last_sales(spark, base_dir), "acquired")
    base = materialize(counts.watch(single_units(extract), "single_unit"))
    fitted = fit_preparation(base)
    parts = features.fit_split(fitted.transform(base), KEY, SPLIT_SEED)
    # The rows of a part lie together, so that a scan of one part can skip the others.
    rows = parts.transform(fitted.transform(base, counts.watch)).sortWithinPartitions("split")
    if saved:
        saved.commit(rows)
        rows = saved.read()
    else:
        rows = rows.persist()
        rows.count()
    fills = {c: None if v is None else float(v) for c, v in fitted.fills.values.items()}
    steps = spark.createDataFrame([(*step, fills) for step in counts.rows()], _STEPS)
    if saved:
        known.commit(steps)
    return _prepared(rows, steps)


def _prepared(rows: DataFrame, steps: DataFrame) -> PreparedSales:
    return PreparedSales(rows, steps.drop("fills"), clean.FillModel(steps.select("fills").first()[0]))


def train_rows(split_df: DataFrame) -> DataFrame:
    return split_df.where(F.col("split") == "train").drop("split")


def split_size_check(split_df: DataFrame) -> DataFrame:
    """Row count of each part against the size the split rule fixes."""
    counts = {r["split"]: r["c"] for r in split_df.groupBy("split").agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(counts.values())
    expected = features.split_sizes(n)
    spark = split_df.sparkSession
    rows = [(part, int(counts.get(part, 0)), int(expected[part])) for part in ("train", "validate", "test")]
    out = spark.createDataFrame(rows, "split string, num_rows bigint, expected_rows bigint")
    return out.withColumn("ok", F.col("num_rows") == F.col("expected_rows"))


def remaining_missing(prepared: DataFrame) -> DataFrame:
    """Columns that still hold NULL or NaN after preparation, with the count."""
    return (
        profile.nulls_by_column(prepared)
        .where(F.col("num_rows_missing") > 0)
        .select("column_name", F.col("num_rows_missing").alias("num_missing"))
    )


def county_summary(extract: DataFrame) -> DataFrame:
    """Per county: parcels, mean logerror, mean finished area, and the overall
    mean finished area of the whole extract on every row."""
    per = extract.groupBy("fips").agg(
        F.count(F.lit(1)).alias("num_parcels"),
        F.avg("logerror").alias("mean_logerror"),
        F.avg("calculatedfinishedsquarefeet").alias("mean_sqft"),
        F.sum("calculatedfinishedsquarefeet").alias("_sum"),
        F.count("calculatedfinishedsquarefeet").alias("_cnt"),
    )
    from pyspark.sql import Window

    # The window runs over one row per county, not over sales.
    everything = Window.partitionBy(F.lit(1))
    overall = F.sum("_sum").over(everything) / F.sum("_cnt").over(everything)
    return (
        per.withColumn("overall_mean_sqft", overall)
        .where(F.col("fips").isNotNull())
        .select("fips", "num_parcels", "mean_logerror", "mean_sqft", "overall_mean_sqft")
    )


# ------------------------------------------------------------ exploration


def compare(train: DataFrame, cohort: str) -> DataFrame:
    """The three recorded comparisons of logerror between two cohorts."""
    if cohort == "fips":
        return stats.compare_cohorts(train, "logerror", F.col("fips") == 6037, F.col("fips") == 6059, "6037", "6059")
    if cohort == "bathrooms":
        return stats.compare_cohorts(
            train, "logerror", F.col("bathroomcnt") <= 2, F.col("bathroomcnt") > 2, "<=2", ">2"
        )
    if cohort == "bedrooms":
        return stats.compare_cohorts(
            train, "logerror", F.col("bedroomcnt") <= 3, F.col("bedroomcnt") > 3, "<=3", ">3"
        )
    raise ValueError(f"unknown cohort {cohort}")


def logerror_boxes(train: DataFrame, by: str) -> DataFrame:
    """Box statistics of logerror per county or per room-count bin."""
    if by == "fips":
        return chartdata.box_stats(train, "logerror", "fips")
    if by == "bathroom_bin":
        binned = train.withColumn("bathroom_bin", right_closed_bin(F.col("bathroomcnt"), [0, 2, 4]))
        return chartdata.box_stats(binned, "logerror", "bathroom_bin")
    if by == "bedroom_bin":
        binned = train.withColumn("bedroom_bin", right_closed_bin(F.col("bedroomcnt"), [0, 3, 6]))
        return chartdata.box_stats(binned, "logerror", "bedroom_bin")
    raise ValueError(f"unknown grouping {by}")


def taxamount_logerror_grid(train: DataFrame, bins: int = 20, area_split: float = 1600.0) -> DataFrame:
    stratum = F.when(F.col("calculatedfinishedsquarefeet") <= area_split, F.lit("le_1600")).otherwise(F.lit("gt_1600"))
    return chartdata.grid_counts(train, "taxamount", "logerror", [stratum.alias("stratum"), F.col("fips")], bins)


def train_histograms(train: DataFrame) -> DataFrame:
    return profile.histograms(train, numeric_columns(train))


# ------------------------------------------------------ jobs over a folder


def acquire_last_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return last_sales_extract(SalesSources.load(spark, base_dir))


def acquire_pair_max_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return pair_max_extract(SalesSources.load(spark, base_dir))


def acquire_key_max_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return key_max_extract(SalesSources.load(spark, base_dir))


def last_sale_per_parcel(spark: SparkSession, base_dir: str) -> DataFrame:
    return last_sales(read_table(spark, base_dir, "predictions"))


def logerror_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_logerror(read_table(spark, base_dir, "predictions"))


def sales_in_2017(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_in_year(read_table(spark, base_dir, "predictions"), 2017)


def properties_with_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return properties_with_lookups(SalesSources.load(spark, base_dir))


def join_coverage_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every link that the extract joins on, how many rows find a partner."""
    links = [(t, KEY, "properties") for t in ("predictions", "unique_properties")]
    links += [("properties", code, name) for name, (code, _) in CODE_TABLES.items()]
    return link_coverage({name: read_table(spark, base_dir, name) for name in SALES_TABLES}, links)


def duplicate_parcel_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_keys(acquire_pair_max_sales(spark, base_dir), "parcelid")


def prepared_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepared_sales_table(spark, base_dir).rows.drop("split")


def split_prepared_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every part's features and target side by side, under the part's name."""
    prepared = prepared_sales_table(spark, base_dir)
    labelled = [part.rows.withColumn("split", F.lit(name)) for name, part in prepared.parts().items()]
    return reduce(DataFrame.unionByName, labelled).select(*prepared.rows.columns)


def shapes_by_preparation_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns that remain of the extract after each preparation step."""
    return prepared_sales_table(spark, base_dir).steps


def split_sizes_prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_size_check(split_prepared_sales(spark, base_dir))


def remaining_nulls_prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return remaining_missing(prepared_sales(spark, base_dir))


def mean_logerror_by_county(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_summary(acquire_last_sales(spark, base_dir))


def _train(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepared_sales_table(spark, base_dir).train


def compare_fips_logerror(spark: SparkSession, base_dir: str) -> DataFrame:
    return compare(_train(spark, base_dir), "fips")


def compare_bathroom_logerror(spark: SparkSession, base_dir: str) -> DataFrame:
    return compare(_train(spark, base_dir), "bathrooms")


def compare_bedroom_logerror(spark: SparkSession, base_dir: str) -> DataFrame:
    return compare(_train(spark, base_dir), "bedrooms")


def levene_three_counties(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.levene_test(_train(spark, base_dir), "logerror", "fips")


def logerror_box_by_fips(spark: SparkSession, base_dir: str) -> DataFrame:
    return logerror_boxes(_train(spark, base_dir), "fips")


def logerror_box_by_bathroom_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    return logerror_boxes(_train(spark, base_dir), "bathroom_bin")


def logerror_box_by_bedroom_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    return logerror_boxes(_train(spark, base_dir), "bedroom_bin")


def taxamount_logerror_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return taxamount_logerror_grid(_train(spark, base_dir))


def train_column_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return train_histograms(_train(spark, base_dir))
