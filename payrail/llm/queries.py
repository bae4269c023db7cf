"""The text operators applied to the tables of one data root."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.llm.common import fold, read_table
from payrail.llm.decontaminate import find_benchmark_passages
from payrail.llm.host_rules import apply_host_rules
from payrail.llm.language_model import score_documents
from payrail.llm.line_dedup import drop_repeated_lines
from payrail.llm.line_quality import score_quality
from payrail.llm.mixing import Mix
from payrail.llm.packing import pack, token_pieces
from payrail.llm.secrets import BASE, find_secrets, span_text
from payrail.llm.simhash import near_duplicate_groups
from payrail.llm.toxicity import score_toxicity
from payrail.llm.url_filter import judge_urls

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document once lines of earlier documents are gone."""
    kept = drop_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def host_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures of every document and the verdict of its source."""
    return apply_host_rules(read_table(spark, root, "documents"), host="source")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def credential_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, by kind and position."""
    found = find_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("found", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{BASE[kind]}")
    return found.select("doc_id", count(0), count(1), count(2),
                        F.sha2(span_text(F.col("found"), len(BASE)), 256).alias("base_sha256"),
                        span_text(F.col("found")).alias("spans"),
                        F.size(F.filter("found", lambda m: m["live"])).cast("long").alias("n_live"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page may be used, by its address."""
    return judge_urls(read_table(spark, root, "pages"), URL_RULES)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document are in the weighted mix."""
    return Mix(read_table(spark, root, "documents")).taken().withColumnRenamed("key", "doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; a third of the keys is never learned from."""
    labels = read_table(spark, root, "labels").where(fold(F.col("doc_id"), 3) != 1)
    return _predictions(score_quality(read_table(spark, root, "documents"), labels), fold(F.col("doc_id"), 3) == 1)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document; a fifth of the keys is never learned from."""
    labels = read_table(spark, root, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return _predictions(score_toxicity(read_table(spark, root, "documents"), labels), fold(F.col("doc_id"), 5) == 0)


def _predictions(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is; a seventh of the keys is never learned from."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = score_documents(read_table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, root, "documents"), tokenizer)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
