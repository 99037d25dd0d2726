"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns what it keeps; its result is written as Parquet and
read again as the docs of the next. All but the last return the columns of docs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import contamination, language, near_duplicates, packing, secrets
from linkrank.llm.batches import fold, written
from linkrank.llm.queries import table, word_tokenizer
from linkrank.session import checkpoint_dir


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language the compression classifier cannot tell."""
    dictionaries = language.sample_dictionaries(docs, "text", "lang", "doc_id", fold("doc_id", 4) != 2)
    return language.only_accepted(docs, dictionaries)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; repeated rows count once.

    A row is named by its id and its text, so that of two rows with one id each is judged by its own text. A row
    without an id stays only if no row of its group has one.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    rows = near_duplicates.near_duplicates(docs.select(name.alias("name"), "text"), "name")
    # Only names that go or come twice meet the texts; most texts pass as they are.
    special = written(rows.groupBy("name").agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1 OR NOT kept").select("name.id", "name.text_hash", "kept"))
    same = docs["doc_id"].eqNullSafe(special["id"]) & (F.xxhash64(docs["text"]) == special["text_hash"])
    repeated = docs.join(special.where("kept"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(special, same, "left_anti").unionByName(repeated).select(*docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.without_leaks(docs, table(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials that look live; widely copied examples stay."""
    masked = secrets.without_live_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack(docs, word_tokenizer())


STAGES = [
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; the tables between them stay in the shared checkpoint folder."""
    docs = table(spark, data_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
