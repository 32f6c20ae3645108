"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir) and
works on all documents that the step before it kept; every step's result is
written and read again, so that a lost executor never costs more than one step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricetide.llm.arrow import read_texts, write_stage
from pricetide.llm.byte_pairs import encode_texts
from pricetide.llm.contamination import remove_contamination
from pricetide.llm.credentials import redact_secrets
from pricetide.llm.line_frequency import drop_rejected
from pricetide.llm.near_duplicates import keep_one_of_each


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that many documents of their source share."""
    return with_length(drop_rejected(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without their benchmark passages."""
    return with_length(remove_contamination(docs, read_texts(spark, tables_dir, "benchmark")))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their secrets masked."""
    return with_length(redact_secrets(docs))


def encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, without its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_texts(docs, ranks, ["doc_id", "lang", "source"]).withColumn("n_tokens", F.size("ids"))


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("encoding", encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = read_texts(spark, tables_dir)
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, tables_dir), name)
    return docs
