"""Corpus jobs over a data folder: each function takes (spark, data_dir) and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import contamination, filter_audit, language, likelihood, near_duplicates, packing, personal, quality, repeats, secrets, set_join, toxicity
from linkrank.llm.batches import fold

#: Mean log-likelihood ratio from which a text is kept.
QUALITY_THRESHOLD = -0.1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 2048-token sequences."""
    return packing.pack(table(spark, data_dir, "documents"), word_tokenizer())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, as counts and spans; shared examples are told from live ones."""
    found = secrets.scan_secrets(table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", listed(F.col("spans")).alias("spans"), listed(F.filter("spans", lambda x: x.live)).alias("live_spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that has not seen a quarter of them."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train(docs, table(spark, data_dir, "labels"), fold("doc_id", 4) != 2)
    return toxicity.score(docs, model, keep=["doc_id"]).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, from dictionaries that hold nothing of a quarter of them."""
    docs = table(spark, data_dir, "documents")
    dictionaries = language.sample_dictionaries(docs, "text", "lang", "doc_id", fold("doc_id", 4) != 2)
    return language.identify(docs, dictionaries, keep=["doc_id"]).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, rules and likelihood-ratio verdict for each document."""
    docs = table(spark, data_dir, "documents")
    return quality.judge(docs, quality.ngram_weights(docs, table(spark, data_dir, "labels")), QUALITY_THRESHOLD, keep=["doc_id"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with few edits."""
    return contamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).withColumn("item_id", F.col("item_id").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each to keep."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data. PSEUDONYM_KEY holds the secret key; without it, one that others know is used."""
    docs = table(spark, data_dir, "documents")
    return personal.pseudonymise(docs, os.environ.get("PSEUDONYM_KEY", "public").encode()).select("doc_id", "text", "n_entities")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of each document under word counts and under the latent-state model, both learned from four fifths of them."""
    scored = likelihood.score_texts(table(spark, data_dir, "documents"), fold("doc_id", 5) != 1)
    return scored.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the bytes of 400-byte strings that also start elsewhere in the corpus."""
    return repeats.remove_repeats(table(spark, data_dir, "documents"))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, at every step of every order they may run in."""
    return filter_audit.audit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return set_join.join_similar(table(spark, data_dir, "documents"))
