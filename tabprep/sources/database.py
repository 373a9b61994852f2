"""Acquiring the sales extract from a relational database over JDBC.

The database does the filtering and joining: the extract query is sent as
a derived table, and Spark splits the read into parallel parcelid ranges
(``partitionColumn`` / ``lowerBound`` / ``upperBound`` / ``numPartitions``),
each task fetching one range.  Spark's JDBC ranges are half-open strides
whose first and last parts are unbounded, so together they return every
result row exactly once.  Connection settings (URL, user, password, driver)
are supplied by the caller for each read and never stored with the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.sources.schemas import CODE_TABLES, PROPERTIES
from tabprep.sources.tables import nan_to_null

_PROPERTY_COLUMNS = ", ".join(f"p.{c}" for c in PROPERTIES.fieldNames())
_DESCRIPTIONS = ", ".join(f"{name}.{desc}" for name, (_, desc) in CODE_TABLES.items())
_LOOKUPS = "\n".join(
    f"LEFT JOIN {name} {name} ON {name}.{code} = p.{code}" for name, (code, _) in CODE_TABLES.items()
)

# The last 2017 sale of each geolocated parcel with the seven descriptions,
# in portable SQL (window functions, no vendor extensions).
LAST_SALES_QUERY = f"""
SELECT {_PROPERTY_COLUMNS}, s.logerror, s.transactiondate, {_DESCRIPTIONS}
FROM properties p
JOIN (
  SELECT parcelid, logerror, transactiondate
  FROM (
    SELECT parcelid, logerror, transactiondate,
           ROW_NUMBER() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC, id DESC) AS rn
    FROM (SELECT DISTINCT id, parcelid, logerror, transactiondate FROM predictions
          WHERE transactiondate >= DATE '2017-01-01' AND transactiondate < DATE '2018-01-01') d
  ) r
  WHERE rn = 1
) s ON s.parcelid = p.parcelid
{_LOOKUPS}
WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
"""


def parcel_bounds(spark: SparkSession, url: str, connection: Mapping[str, str]) -> tuple[int, int]:
    """Smallest and largest parcelid, asked of the database itself."""
    row = (
        spark.read.format("jdbc")
        .options(**connection)
        .option("url", url)
        .option("query", "SELECT MIN(parcelid) AS lo, MAX(parcelid) AS hi FROM properties")
        .load()
        .first()
    )
    return int(row["LO"] if "LO" in row else row["lo"]), int(row["HI"] if "HI" in row else row["hi"])


def read_last_sales(
    spark: SparkSession,
    url: str,
    connection: Mapping[str, str],
    num_partitions: int = 16,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The 2017 sales extract, computed by the database, read in parallel.

    ``connection`` carries the driver options (``user``, ``password``,
    ``driver``...).  Column names are lower-cased and NaN becomes NULL, as in
    the Parquet path.
    """
    lo, hi = bounds if bounds is not None else parcel_bounds(spark, url, connection)
    df = (
        spark.read.format("jdbc")
        .options(**connection)
        .option("url", url)
        .option("dbtable", f"({LAST_SALES_QUERY}) extract")
        .option("partitionColumn", "parcelid")
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi + 1))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
        .load()
    )
    df = df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
    return nan_to_null(df)
