"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a table that is written
before the next stage reads it.  All but the last return the columns they got.
Columns beyond ``doc_id``, ``text``, ``source`` and ``n_chars`` pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.line_dedup import drop_repeated_lines
from starhouse.llm.packing import pack
from starhouse.llm.quality_rules import judge_documents
from starhouse.llm.secret_scan import mask_secrets, scan_new_texts
from starhouse.llm.simhash import one_of_each
from starhouse.llm.tables import read_table, stored


def with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``docs`` with new texts and, where it is given, their new length."""
    changed = docs.withColumn("text", text)
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))
    return changed.select(*columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects documents by the quality rules and their host's record."""
    return judge_documents(docs).where("quality.kept").select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves lines that three or more documents share in one of them only."""
    return with_text(drop_repeated_lines(docs), F.col("lines.text"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints differ in three bits or fewer."""
    return one_of_each(docs, shingle=3, distance=3)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts."""
    found, secret = scan_new_texts(docs), F.size("findings") > 0
    masked = with_text(found.where(secret), mask_secrets(F.col("text"), F.col("findings")), docs.columns)
    return with_text(found.where(~secret), F.col("text"), docs.columns).union(masked)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the texts and packs them into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs.select("doc_id", "text"), tokenizer)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("secret scans", remove_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
