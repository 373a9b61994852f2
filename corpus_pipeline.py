"""Prepares a folder's ``documents`` as training data, in stages.

Every stage takes the documents that the one before it kept.  All stages but
the last return the columns of ``documents``:

1. ``toxicity`` drops documents that a classifier finds toxic.
2. ``near duplicates`` keeps one document, that with the smallest id, of each group.
3. ``personal data`` masks e-mail addresses, phone numbers and the like in texts.
4. ``source mix`` repeats or drops documents so that sources have their target weights.
5. ``tokens`` returns each document's token ids.

A column ``n_chars`` is kept in step with masked texts.  Null texts count as empty
and are documents like others: they stay null up to the last stage, where they have
no tokens.  An empty table gives an empty result.  Columns of any other name pass
through all stages but the last unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.bpe import encode_texts, tokenizer_path
from tabprep.llm.mixing import mix
from tabprep.llm.personal_data import mask_texts
from tabprep.llm.simhash import near_duplicates
from tabprep.llm.storage import save, unused_name
from tabprep.llm.toxicity import fit_toxicity, held_out, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    score = unused_name(docs, "toxicity score")
    scored = score_toxicity(docs, fit_toxicity(docs, labels), score_col=score)
    return scored.where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group, that with the smallest id."""
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))  # ids may repeat
    key = lambda r: F.concat_ws(":", r["doc_id"], r["text_hash"])
    found = near_duplicates(docs.select(row.alias("row"), "text"), id_col="row")
    name = unused_name(docs, "row key")
    first = found.where(F.col("row").eqNullSafe(F.col("component_id"))).select(key(F.col("row")).alias(name))
    return docs.withColumn(name, key(row)).join(first, name, "left_semi").dropDuplicates([name]).drop(name)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    masked = mask_texts(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encode_texts(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
