"""Mix sources of texts to target weights.

Every document has a fixed place between 0 and 1, a hash of its id.  A source
that should give r times its size gives every document floor(r) times, and
once more those whose place lies below a threshold.  The threshold comes from
histograms: sizes are summed by source and hash bucket, the bucket in which
the budget runs out is found, and only that bucket is divided further, until
it holds a single hash.  Thresholds are nested, so a larger budget keeps every
document that a smaller one took.  Documents are never sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.llm.storage import save, unused_name

#: Weights of the sources in name order, repeating; null comes last.
WEIGHTS = (5, 2, 1)
#: Most copies of a document, and so of a source's size.
MOST = 3
#: Bits of the hash that each histogram resolves; together they cover all 60.
LEVELS = (12, 12, 12, 12, 12)
WORD = "[^\\x20\\x09-\\x0D]+"


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MOST) -> DataFrame:
    """``source``, ``number``, ``source_size`` and ``target`` for each source of ``sizes``.

    Targets share the total size by weight.  A target stops at ``most`` times
    its source's size and the others share the excess by weight.  With sources
    ordered by size per weight, the common share per weight is the largest of
    those found by taking the first k sources as stopped, for every k.
    Only one row for each source is handled here.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), "number")
    before, onward = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy(F.lit(1)))
    share = (total - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")))
        .withColumn("share", share)
        .withColumn("share", F.max("share").over(Window.partitionBy(F.lit(1))))
        .select("source", "number", "source_size", F.least(F.col("share") * F.col("weight"), F.col("source_size") * F.lit(float(most))).alias("target"))
    )


def hash_thresholds(placed: DataFrame, budgets: DataFrame) -> DataFrame:
    """``number`` and ``threshold``: documents with a smaller ``place`` fill the budget.

    ``placed`` has ``number``, ``place`` (60 bits) and ``size``; ``budgets`` has
    ``number`` and ``budget``.  The document on which the budget runs out is
    taken if that comes nearer to the budget.
    """
    state = budgets.select("number", F.lit(0).cast("long").alias("low"), F.col("budget").alias("left"))
    shift = sum(LEVELS)
    for bits in LEVELS:
        shift -= bits
        span = F.lit(1 << (shift + bits)).cast("long")
        inside = placed.join(state, "number").where((F.col("place") >= F.col("low")) & (F.col("place") < F.col("low") + span))
        histogram = inside.groupBy("number", "low", "left", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("size"))
        running = F.coalesce(F.sum("size").over(Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        last = shift == 0
        fits = F.col("before") + (F.col("size") / 2 if last else F.col("size")) <= F.col("left")
        found = (
            histogram.withColumn("before", running)
            .withColumn("fits", fits)
            .groupBy("number")
            .agg(
                # The first bucket that no longer fits, or the end of the last one where all fit.
                F.min(F.when(~F.col("fits"), F.struct("bucket", "before"))).alias("over"),
                F.max(F.struct((F.col("bucket") + 1).alias("bucket"), (F.col("before") + F.col("size")).alias("before"))).alias("end"),
            )
            .withColumn("at", F.coalesce("over", "end"))
            .select("number", F.shiftleft(F.col("at.bucket"), shift).alias("found"), F.col("at.before").alias("used"))
        )
        state = save(
            state.join(found, "number", "left").select("number", F.coalesce("found", "low").alias("low"), (F.col("left") - F.coalesce("used", F.lit(0))).alias("left")),
            "mix-thresholds",
        )
    return state.select("number", F.col("low").alias("threshold"))


def _place(id_col: str):
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col)), 64 - sum(LEVELS))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights=WEIGHTS, most: int = MOST) -> DataFrame:
    """One row for each source: ``source_size``, ``target``, ``whole`` and ``threshold``.

    All of a source's documents are taken ``whole`` times, and once more if
    their place is below ``threshold``.  Null texts have size 0.  Null is a
    source of its own.  The result depends only on the rows, so reruns agree.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = save(docs.select(F.col(source_col).alias("source"), size.alias("size"), _place(id_col).alias("place")), "mix-sizes")
    targets = save(source_targets(sized, weights, most), "mix-targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    placed = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select("size", "place", "number")
    budgets = targets.select("number", ((ratio - F.floor(ratio)) * F.col("source_size")).alias("budget"))
    thresholds = hash_thresholds(placed, budgets)
    return save(targets.join(thresholds, "number").select("source", "source_size", "target", F.floor(ratio).alias("whole"), "threshold"), "mix-plan")


def with_copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source", copies_col: str = "copies", most: int = MOST) -> DataFrame:
    """``docs`` with how often the mix takes each row.  Rows with the same id and source are taken alike."""
    rule = unused_name(docs, "rule")
    copies = F.least(F.lit(most), F.col(f"{rule}.whole") + (_place(id_col) < F.col(f"{rule}.threshold")).cast("int")).cast("int")
    rules = plan.select(F.struct("source", "whole", "threshold").alias(rule))
    joined = docs.drop(copies_col).join(rules, F.col(source_col).eqNullSafe(F.col(f"{rule}.source")))
    return joined.withColumn(copies_col, copies).drop(rule)


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights=WEIGHTS, most: int = MOST) -> DataFrame:
    """``docs`` as the mix takes them: rows left out, kept or repeated."""
    copies = unused_name(docs, "copies")
    taken = with_copies(docs, plan_mix(docs, id_col, text_col, source_col, weights, most), id_col, source_col, copies, most)
    return taken.where(F.col(copies) > 0).withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).drop(copies)


def mix_report(spark, folder: str) -> DataFrame:
    """How many words of each of ``documents`` the mix takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    plan = plan_mix(docs)
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    told = plan.select(F.col("source").alias("name"), "source_size", "target")
    return with_copies(sizes, plan).join(told, F.col("source").eqNullSafe(F.col("name"))).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
