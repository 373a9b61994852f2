"""Headered delimited text with a leading row-number column.

Values are written so that reading back with the same schema returns them
exactly: NULL is an empty field, the empty text is a quoted empty field,
surrounding and inner spaces are kept, and quotes are doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tabprep.session import materialize

ROW_NUMBER = "_row_number"

_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Number rows 0..n-1 without moving them.

    Rows keep their partitions: each partition's count gives its offset (one
    small job, one number per partition to the driver) and a row's number is
    its offset plus its position inside the partition.  The input must be
    deterministic, e.g. read from storage or checkpointed.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = dict(tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("c")).select("_pid", "c").collect())
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    table = F.array(*[F.lit(o).cast("long") for o in offsets]) if offsets else F.array().cast("array<bigint>")
    offset = F.coalesce(F.element_at(table, F.col("_pid") + 1), F.lit(0).cast("long"))
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.select((offset + position).alias(ROW_NUMBER), *df.columns)


def write_numbered_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered text whose first column, with an empty name,
    numbers the rows from 0."""
    # Numbering needs the same rows in the same partitions twice: save them.
    numbered = with_row_numbers(materialize(df))
    header = numbered.select(F.col(ROW_NUMBER).alias(""), *df.columns)
    # On write the empty text becomes a quoted empty field; NULL stays bare.
    header.write.options(**_OPTIONS).option("emptyValue", '""').csv(path)


# The reader maps a bare empty field to NULL; a quoted empty field is read as
# this marker and turned back into the empty text.
_EMPTY_MARK = "\u0000"


def read_numbered_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read text written by ``write_numbered_csv`` back with ``schema``."""
    full = StructType([StructField(ROW_NUMBER, LongType(), True), *schema.fields])
    raw = (
        spark.read.schema(full)
        .options(**_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("enforceSchema", "true")
        .csv(path)
    )
    return _with_empty_texts(raw, schema)


def _with_empty_texts(raw: DataFrame, schema: StructType) -> DataFrame:
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, StringType):
            c = F.col(f.name)
            cols.append(F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return raw.select(*cols)


def read_by_position(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headered text whose columns stand in the order of ``schema``.

    The header's own names don't matter.  Text with another number of columns is
    refused at once if the first file's header shows it, or else by the task
    that meets a longer or shorter row, so a value never lands under a wrong name.
    """
    width = len(spark.read.options(**_OPTIONS).csv(path).columns)
    if width != len(schema):
        raise ValueError(f"{path} has {width} columns, not {len(schema)}")
    # With column pruning the parser would not look at the length of a row.
    strict = {"mode": "FAILFAST", "columnPruning": "false", "emptyValue": _EMPTY_MARK}
    return _with_empty_texts(spark.read.schema(schema).options(**_OPTIONS | strict).csv(path), schema)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | None = None, index_col: bool = False
) -> DataFrame:
    """Read any headered delimited text.

    Without ``schema`` the column types are inferred from the data (one extra
    pass over the files).  With ``index_col`` the first column is a row key,
    such as the row numbers ``write_numbered_csv`` writes; it is named
    ``_row_number`` when its header is empty, and is never a feature.
    """
    reader = spark.read.options(**_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    if index_col and df.columns and df.columns[0] in ("", "_c0"):
        df = df.withColumnRenamed(df.columns[0], ROW_NUMBER)
    return df
