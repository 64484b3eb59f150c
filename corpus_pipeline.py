"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) - the documents its predecessor kept and the folder of the
tables - and returns a DataFrame, which is written as Parquet and read again as the next one's
documents. All but the last return the columns of ``documents``. Nulls, empty texts, repeated rows
and further columns are treated as the operators' own descriptions say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import decontamination, near_duplicates, packing, personal_data, quality
from kassa.llm.tables import read_table, stored


def _in_small_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python a thousand at a time: whole documents make large batches, which
    the JVM and Python both hold in memory. The settings stay for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    _in_small_batches(spark)
    labels = read_table(spark, sf_dir, "labels")
    model = quality.learn_quality(read_table(spark, sf_dir, "documents"), labels)
    score = "_".join(["score", *docs.columns])  # a name that no column has
    return quality.score_quality(docs, model, score).where(F.col(score) >= quality.GOOD).drop(score)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _in_small_batches(spark)
    return near_duplicates.one_of_each_group(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of benchmark items."""
    _in_small_batches(spark)
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def anonymous_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and count their characters anew."""
    _in_small_batches(spark)
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text"))
                             .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of tokens."""
    _in_small_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("personal data", anonymous_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
