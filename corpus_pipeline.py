"""Prepare a training corpus from a table of documents, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet, and
returns them with the same columns; the last returns the mix, blocks of text in slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.llm.common import read_table, stage
from payrail.llm.decontaminate import cut_spans, find_benchmark_passages
from payrail.llm.line_dedup import drop_repeated_lines
from payrail.llm.line_quality import score_quality
from payrail.llm.mixing import mix_sources
from payrail.llm.simhash import near_duplicate_groups


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all columns as one, so that none can clash with new ones."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("_doc"))


def _unpacked(rows: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs`` again, with another text if one is given."""
    return rows.select(*[text.alias(c) if c == "text" and text is not None else F.col("_doc")[c].alias(c)
                         for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = score_quality(_packed(docs), read_table(spark, root, "labels"), carry=("_doc",))
    return _unpacked(scored.where("score >= 0.5"), docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that an earlier document has; a null text becomes an empty one."""
    return _unpacked(drop_repeated_lines(_packed(docs), carry=("_doc",)), docs, F.col("kept_text"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    first = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    found = find_benchmark_passages(_packed(docs), read_table(spark, root, "benchmark"), carry=("_doc",))
    return _unpacked(found, docs, cut_spans(F.col("_doc")["text"], F.col("spans")))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The weighted mix: shard, slot, position, source, doc_id and the text there."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_to_target_weights),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, root), name.replace(" ", "-"))
    return docs
