"""From raw documents to token IDs: the stages of a training corpus, in order.

Each stage is ``(name, function)``; a function takes ``(spark, docs, folder)``,
works on all documents that the stage before kept, and returns a DataFrame. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from kohyo.llm.byte_bpe import encode_texts
from kohyo.llm.common import broadcast_if_small, read_table, stored
from kohyo.llm.decontamination import leaked_items
from kohyo.llm.exact_dedup import exact_duplicates
from kohyo.llm.language_id import UNKNOWN, fit_languages, identify_languages
from kohyo.llm.near_dedup import near_duplicates


def without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` without the ``doc_id``s of ``dropped``."""
    return docs.join(broadcast_if_small(stored(dropped.select("doc_id").distinct(), name)), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no recognisable language, such as null texts and texts without letters."""
    model = fit_languages(docs)
    if model is None:  # no labelled text to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return without(docs, found.where(F.col("lang_pred") == UNKNOWN), "no-language")


def one_of_each_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return without(docs, exact_duplicates(docs).where("not kept"), "exact-copies")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates: five-word shingles, 80 percent."""
    return without(docs, near_duplicates(docs, width=5, percent=80).where("not kept"), "near-copies")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``; one of fewer than five words is only a mention, not a leak."""
    return without(docs, leaked_items(docs, read_table(spark, folder, "benchmark")).where("item_words >= 5"), "leaked")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids, text``: packed 32-bit token IDs, and the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_texts(docs, ranks, decoded=True).select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", known_language),
    ("exact_dedup", one_of_each_text),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
