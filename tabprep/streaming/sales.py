"""Streaming jobs over arriving sales and properties.

Sources are file streams (any folder new Parquet files land in, read in
arrival order).  Every job records its progress in a checkpoint folder, so a
stopped job resumes where it left off, and every sink is either Spark's
exactly-once file sink or a merge that gives the same table when a batch is
applied twice.  Late sales count whenever they arrive: no watermark drops
them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabprep.functions.expressions import missing
from tabprep.operators.relational import in_year, latest_per_key
from tabprep.sources.schemas import PREDICTIONS, PROPERTIES
from tabprep.sources.store import CommittedTable
from tabprep.sources.tables import nan_to_null

SALE_COLUMNS = ("parcelid", "id", "logerror", "transactiondate", "loaded_at")


def file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def sales_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return nan_to_null(file_stream(spark, folder, PREDICTIONS, files_per_batch))


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ------------------------------------------------------------- last-sale upsert


def _latest(df: DataFrame) -> DataFrame:
    return latest_per_key(df, "parcelid", ["transactiondate", "id"], ["logerror", "loaded_at"]).select(*SALE_COLUMNS)


def _upsert_last_sales(table: CommittedTable, compact_every: int):
    def apply(batch: DataFrame, batch_id: int) -> None:
        # Only this batch's rows are written: one latest sale per parcel.
        table.append(_latest(batch))
        if table.num_folders() > compact_every:
            table.commit(_latest(table.read()))

    return apply


def start_last_sale_upsert(
    sales: DataFrame,
    table_location: str,
    checkpoint: str,
    year: int = 2017,
    available_now: bool = True,
    compact_every: int = 8,
) -> StreamingQuery:
    """Keep, per parcel, its latest sale of ``year`` in a table keyed by parcelid.

    Each micro-batch is reduced to one latest sale per parcel and appended to
    the table; readers merge on read by the same rule (latest date, ties to
    the greatest id), and once more than ``compact_every`` parts accumulate
    they are folded into one.  A batch costs work in proportion to its own
    size, not the table's.  The merge is idempotent, so a batch replayed after
    a restart, or a sale id arriving twice, leaves the result as it was.
    """
    table = CommittedTable(sales.sparkSession, table_location)
    dated = sales.where(in_year("transactiondate", year)).select(*SALE_COLUMNS)
    return _start(dated.writeStream.foreachBatch(_upsert_last_sales(table, compact_every)), checkpoint, available_now)


def read_last_sales(spark: SparkSession, table_location: str) -> DataFrame:
    """The maintained table: one row per parcel, merged on read."""
    table = CommittedTable(spark, table_location).read()
    if table is None:
        return spark.createDataFrame([], PREDICTIONS).select(*SALE_COLUMNS)
    return _latest(table)


# ------------------------------------------------------------------ dedupe


def start_sale_dedupe(sales: DataFrame, table_location: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every sale once to a clean table.

    Later copies of a sale id are dropped however late they come: the
    de-duplication state keeps every id seen (no watermark).  The file sink's
    log makes appends exactly-once across restarts.
    """
    deduped = sales.dropDuplicates(["id"]).select(*SALE_COLUMNS)
    writer = deduped.writeStream.format("parquet").option("path", table_location).outputMode("append")
    return _start(writer, checkpoint, available_now)


def read_clean_sales(spark: SparkSession, table_location: str) -> DataFrame:
    return spark.read.schema(PREDICTIONS).parquet(table_location).select(*SALE_COLUMNS)


# --------------------------------------------------------- monthly monitor


def _snapshot(table: CommittedTable):
    def apply(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch)

    return apply


def county_lookup(properties: DataFrame) -> DataFrame:
    """``(parcelid, fips)`` of parcels with a county, hash-partitioned by
    parcelid and kept for the life of the session.

    A stream-static join plans the static side again for every micro-batch.
    Partitioned once and cached, the lookup is never shuffled again: each
    batch's sales are shuffled to its partitions, or broadcast when small.
    A lost executor's blocks are rebuilt from the property scan.
    """
    parts = int(properties.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lookup = properties.select("parcelid", "fips").where(F.col("fips").isNotNull() & F.col("parcelid").isNotNull())
    return lookup.repartition(parts, "parcelid").persist(StorageLevel.MEMORY_AND_DISK)


def start_logerror_by_county_month(
    sales: DataFrame, properties: DataFrame, table_location: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running sales count, mean and mean absolute logerror per transaction
    month and county.

    Sales are de-duplicated by id, take their county from the static property
    table (a stream-static join on parcelid against ``county_lookup``), and
    update the month of their sale date, never the arrival month.  The
    grouped state is bounded by months x counties, so each batch publishes
    the whole result.
    """
    sales = sales.dropDuplicates(["id"]).join(county_lookup(properties), "parcelid", "inner")
    grouped = sales.groupBy(F.trunc("transactiondate", "month").alias("month"), "fips").agg(
        F.count(F.lit(1)).alias("num_sales"),
        F.sum("logerror").alias("_sum"),
        F.sum(F.abs("logerror")).alias("_abs"),
    )
    table = CommittedTable(sales.sparkSession, table_location)
    writer = grouped.writeStream.outputMode("complete").foreachBatch(_snapshot(table))
    return _start(writer, checkpoint, available_now)


def read_logerror_by_county_month(spark: SparkSession, table_location: str) -> DataFrame:
    t = CommittedTable(spark, table_location).read()
    return t.select(
        F.col("month").cast("date"),
        F.col("fips").cast("int"),
        F.col("num_sales").cast("bigint"),
        (F.col("_sum") / F.col("num_sales")).alias("mean_logerror"),
        (F.col("_abs") / F.col("num_sales")).alias("mean_abs_logerror"),
    )


# ------------------------------------------------------- missing-value profile


def start_nulls_by_column(
    properties: DataFrame, table_location: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running count of rows and of missing values per column.

    A global streaming aggregate: its state is one row of counters whatever
    the data size, checkpointed, and published whole after every batch.
    """
    columns = properties.columns
    counts = properties.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing(properties, c)).alias(f"_m{i}") for i, c in enumerate(columns)],
    )
    table = CommittedTable(properties.sparkSession, table_location)
    writer = counts.writeStream.outputMode("complete").foreachBatch(_snapshot(table))
    return _start(writer, checkpoint, available_now)


def read_nulls_by_column(spark: SparkSession, table_location: str, columns=tuple(PROPERTIES.fieldNames())) -> DataFrame:
    from tabprep.operators.profile import rank_missing

    state = CommittedTable(spark, table_location).read()
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i).alias("_position"),
            F.col(f"_m{i}").cast("bigint").alias("num_rows_missing"),
            F.col("_rows").alias("_rows"),
        )
        for i, c in enumerate(columns)
    ]
    return rank_missing(state.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*"))


def properties_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return file_stream(spark, folder, PROPERTIES, files_per_batch)
