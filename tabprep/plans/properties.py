"""Profiling and cleaning jobs over the assessor's property table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.expressions import missing, numeric_columns
from tabprep.operators import clean, profile
from tabprep.operators.quantiles import approx_quantiles_by_group, quantiles_by_group
from tabprep.operators.relational import filter_in, first_rows
from tabprep.plans.property_sales import MEDIAN_COLUMNS, MODE_COLUMNS, SINGLE_UNIT_CODES, TRIM_COLUMNS
from tabprep.sources.schemas import SOURCE_TABLES
from tabprep.sources.tables import read_table

# Text columns that the constant fill marks as missing.
CODE_TEXT_COLUMNS = ("propertycountylandusecode", "propertyzoningdesc")
MISSING_TEXT = "missing_value"


def _properties(spark: SparkSession, base_dir: str, nan_as_null: bool = True) -> DataFrame:
    return read_table(spark, base_dir, "properties", nan_as_null=nan_as_null)


def nulls_by_column_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.nulls_by_column(_properties(spark, base_dir, nan_as_null=False))


def nulls_by_row_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.nulls_by_row(_properties(spark, base_dir, nan_as_null=False))


def row_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.row_null_counts(_properties(spark, base_dir, nan_as_null=False), "parcelid")


def column_info_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.column_info(_properties(spark, base_dir, nan_as_null=False))


def describe_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.describe(_properties(spark, base_dir))


def table_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of every source table, repeats counted."""
    shapes = [profile.table_shape(read_table(spark, base_dir, t, nan_as_null=False), t) for t in SOURCE_TABLES]
    return reduce(DataFrame.unionByName, shapes)


def landuse_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.value_counts(_properties(spark, base_dir), "propertycountylandusecode")


def parcels_by_county_landuse(spark: SparkSession, base_dir: str) -> DataFrame:
    props = _properties(spark, base_dir)
    return (
        props.where(F.col("fips").isNotNull() & F.col("propertylandusetypeid").isNotNull())
        .groupBy("fips", "propertylandusetypeid")
        .agg(F.count(F.lit(1)).alias("num_parcels"))
    )


def tax_value_quartiles_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles per city; the hot city is handled like any other group
    (see ``quantiles_by_group``)."""
    props = _properties(spark, base_dir)
    return quantiles_by_group(
        props, "taxvaluedollarcnt", [0.25, 0.5, 0.75], ["regionidcity"], ["q1", "median", "q3"]
    )


def approx_tax_value_quartiles_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    props = _properties(spark, base_dir).where(F.col("regionidcity").isNotNull())
    return approx_quantiles_by_group(
        props, "taxvaluedollarcnt", [0.25, 0.5, 0.75], ["regionidcity"], ["q1", "median", "q3"], rank_error=0.001
    )


def iqr_fences_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    props = _properties(spark, base_dir)
    return clean.iqr_fences(props, numeric_columns(props), k=1.5)


def sparse_column_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.sparse_column_report(_properties(spark, base_dir, nan_as_null=False), 0.5)


def handle_missing_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.handle_missing_values(_properties(spark, base_dir), 0.5, 0.75)


def impute_median_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    props = _properties(spark, base_dir).select("parcelid", *MEDIAN_COLUMNS)
    return clean.fit_median(props, MEDIAN_COLUMNS).transform(props)


def approx_impute_median_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    props = _properties(spark, base_dir).select("parcelid", *MEDIAN_COLUMNS)
    return clean.fit_approx_median(props, MEDIAN_COLUMNS, rank_error=0.001).transform(props)


def impute_mode_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    props = _properties(spark, base_dir).select("parcelid", *MODE_COLUMNS)
    return clean.fit_most_frequent(props, MODE_COLUMNS).transform(props)


def impute_mean_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mean fill for value columns and a constant fill for the unit count
    (0) and the two code texts ('missing_value')."""
    props = _properties(spark, base_dir).select("parcelid", *MEDIAN_COLUMNS, "unitcnt", *CODE_TEXT_COLUMNS)
    filled = clean.fit_mean(props, MEDIAN_COLUMNS).transform(props)
    filled = clean.fit_constant(["unitcnt"], 0.0).transform(filled)
    return clean.fit_constant(CODE_TEXT_COLUMNS, MISSING_TEXT).transform(filled)


def filter_single_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    return filter_in(_properties(spark, base_dir, nan_as_null=False), "propertylandusetypeid", SINGLE_UNIT_CODES)


def trim_outliers_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    props = _properties(spark, base_dir, nan_as_null=False)
    return clean.remove_outliers(props, TRIM_COLUMNS, k=1.5)[0]


def approx_trim_outliers_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    props = _properties(spark, base_dir, nan_as_null=False)
    return clean.remove_outliers(props, TRIM_COLUMNS, k=1.5, approx_rank_error=0.001)[0]


def first_rows_properties(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    return first_rows(_properties(spark, base_dir, nan_as_null=False), "parcelid", n)


def missing_mask(df: DataFrame) -> DataFrame:
    """Boolean frame marking missing cells, for interactive inspection."""
    return df.select(*[missing(df, c).alias(c) for c in df.columns])
