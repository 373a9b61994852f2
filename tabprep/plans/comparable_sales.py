"""Sales to compare a home with: the nearest homes that were sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.nearest import nearest
from tabprep.plans.property_sales import KEY, last_sales, sales_in_year
from tabprep.sources.tables import read_table

NEIGHBOURS = 5
#: Stored coordinates are degrees times this.
COORDINATE_UNIT = 1e6


def nearest_sold(homes: DataFrame, sales: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For every home of known place, the ``k`` nearest other homes in ``sales``, one row each."""
    degrees = [(F.col(c) / COORDINATE_UNIT).alias(c) for c in ("latitude", "longitude")]
    sold = sales.groupBy(KEY).agg(F.min(F.struct("latitude", "longitude", "logerror", "transactiondate")).alias("sale")).select(KEY, "sale.*")
    found = nearest(homes.select(KEY, *degrees), sold.select(KEY, *degrees, "logerror", "transactiondate"), KEY, k)
    return found.select(KEY, "rank", F.col(f"candidate.{KEY}").alias("sold_parcelid"), "distance_km", "candidate.logerror", "candidate.transactiondate")


def nearest_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every home with the homes nearest to it among those sold in 2017."""
    homes = read_table(spark, base_dir, "properties", present=("latitude", "longitude")).select(KEY, "latitude", "longitude")
    sales = last_sales(sales_in_year(read_table(spark, base_dir, "predictions"), 2017))
    return nearest_sold(homes, homes.join(sales, KEY))
