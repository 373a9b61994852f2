"""Reading the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabprep.sources.schemas import CODE_TABLES, SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, base_dir: str, name: str, *, nan_as_null: bool = True, present: tuple[str, ...] = ()
) -> DataFrame:
    """Read one source table under ``base_dir`` with its declared schema.

    With ``nan_as_null`` (the default) floating-point NaN becomes NULL on entry,
    so every later comparison, count and statistic treats it as missing.
    ``present`` keeps only rows where those columns hold a value (not NULL,
    not NaN); the test runs on the stored columns, so its not-null part
    reaches the Parquet scan.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    for c in present:
        cond = F.col(c).isNotNull()
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            cond = cond & ~F.isnan(F.col(c))
        df = df.where(cond)
    return nan_to_null(df) if nan_as_null else df


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column, keeping column order."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_code_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in CODE_TABLES}
