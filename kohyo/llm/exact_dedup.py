"""Exact duplicates by content-defined chunk recipes.

Texts are cut where a rolling hash of their own bytes says so, so equal texts
are cut alike. Each distinct chunk is moved once and gets a verified identifier;
from then on a document is only its *recipe*, the ordered list of chunk
identifiers, and equal recipes mean equal texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from kohyo.llm.common import broadcast_if_small, read_table, stored, text_slices, texts_of, utf8_bytes

MEAN_CHUNK = 2048       # bytes; a power of two
LONGEST_CHUNK = 32768   # bytes
WINDOW = 32             # bytes that decide whether a cut follows them


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions after which a chunk ends, for many texts laid end to end.

    The rolling hash of the last 32 bytes is built by doubling the window five
    times. Windows that reach into the text before are no cuts, so a text's cuts
    depend on nothing but its own bytes.
    """
    codes = np.random.default_rng(7).integers(1, 1 << 32, 256, dtype=np.uint32)
    rolling = codes[data]
    width = 1
    while width < WINDOW:
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width) if width < 32 else 0)
        width *= 2
    cuts = np.flatnonzero(rolling >> np.uint32(32 - MEAN_CHUNK.bit_length() + 1) == 0) + 1
    text_start = offsets[np.searchsorted(offsets, cuts - 1, side="right") - 1]
    ends = np.unique(np.concatenate([cuts[cuts - text_start >= WINDOW], offsets[1:][np.diff(offsets) > 0]]))
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    long = np.flatnonzero(ends - starts > LONGEST_CHUNK)
    forced = [np.arange(starts[i] + LONGEST_CHUNK, ends[i], LONGEST_CHUNK) for i in long]
    return np.unique(np.concatenate([ends, *forced])).astype(np.int64)


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = utf8_bytes(batch.column("text"))
        ends = chunk_ends(data, offsets)
        bounds = np.concatenate([[0], ends]).astype(np.int32)
        chunks = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        of_row = np.searchsorted(ends, offsets, side="right").astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_sha256"), pa.ListArray.from_arrays(of_row, chunks)],
            ["doc_id", "text_sha256", "chunks"])


def chunk_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, chunks`` of every text with each white-space run as one space."""
    plain = F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")
    return (texts_of(docs).select("doc_id", plain.alias("text"))
            .withColumn("text_sha256", F.sha2("text", 256))
            .mapInArrow(_cut_texts, "doc_id long, text_sha256 string, chunks array<binary>"))


def _fingerprint(chunk, bits: int):
    return F.shiftrightunsigned(F.xxhash64(chunk), 64 - bits)


def clashing_chunks(chunked: DataFrame, bits: int = 64) -> DataFrame:
    """``fp, chunk, ordinal`` of the fingerprints that more than one distinct chunk has.

    Every distinct chunk is compared byte for byte with the others of its
    fingerprint; copies are merged before the shuffle.
    """
    return (chunked.select(F.explode("chunks").alias("chunk"))
            .select(_fingerprint("chunk", bits).alias("fp"), "chunk").distinct()
            .groupBy("fp").agg(F.collect_list("chunk").alias("found"))
            .where(F.size("found") > 1)
            .select("fp", F.posexplode(F.array_sort("found")).alias("ordinal", "chunk")))


def chunk_recipes(docs: DataFrame, bits: int = 64) -> DataFrame:
    """``doc_id, text_sha256, recipe, ties``: equal (recipe, ties) mean equal texts.

    ``recipe`` lists the chunks' fingerprints in order. ``ties`` tells chunks
    apart whose fingerprints clash; it is empty unless that happened.
    """
    chunked = chunk_texts(docs)
    recipes = chunked.select("doc_id", "text_sha256",
                             F.transform("chunks", lambda c: _fingerprint(c, bits)).alias("recipe"))
    clashes = stored(clashing_chunks(chunked, bits), "chunk-clashes")
    if clashes.isEmpty():
        return recipes.withColumn("ties", F.array().cast("array<struct<pos:int,ordinal:int>>"))
    ties = (chunked.select("doc_id", F.posexplode("chunks").alias("pos", "chunk"))
            .withColumn("fp", _fingerprint("chunk", bits))
            .join(broadcast_if_small(clashes), ["fp", "chunk"])
            .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("pos", "ordinal"))).alias("ties")))
    return recipes.join(ties, "doc_id", "left").withColumn("ties", F.coalesce("ties", F.array()))


def exact_duplicates(docs: DataFrame, bits: int = 64) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after each run of ASCII white space became
    one space; the smallest ``doc_id`` of a group stays. A null text counts as
    empty, and all empty texts are one group. Other columns are not read, so
    their names never clash. An empty table gives an empty result.
    """
    recipes = stored(chunk_recipes(docs, bits), "recipes")
    groups = stored(recipes.groupBy("recipe", "ties").agg(F.min("doc_id").alias("keep_id"),
                                                          F.count("*").alias("group_size"))
                    .where("group_size > 1"), "copy-groups")
    return (recipes.join(groups, ["recipe", "ties"], "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256"))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, folder, "documents"))
