"""Near duplicates by SuperMinHash, banding and exact confirmation.

Every distinct word shingle of a text visits the signature's slots in its own
random order; its rank in that order plus a random fraction competes for the
slot. Because one shingle cannot win many slots with equal luck, signatures vary
less than independent hash functions would, and a text is finished as soon as no
later rank can win. Signatures are cut into bands, texts that share a band form
candidate groups, and links inside a group are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from kohyo.llm.common import (SpanHasher, broadcast_if_small, lower_ascii, mix, read_table, stored, text_slices,
                              texts_of, utf8_bytes, word_spans)
from kohyo.llm.components import connected_components

SLOTS = 181                # prime, so that a line modulo SLOTS visits every slot once
MISSED = 1e-6              # accepted chance that no band shows a link at the threshold
BLOCK_SHINGLES = 1_000_000  # shingles and texts that one confirming task compares, about
BLOCK_TEXTS = 2_000
_FRACTION = np.uint64(56)  # bits below a rank


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``width`` words, lower-casing A-Z.

    A text with fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    data, offsets = utf8_bytes(texts)
    data = lower_ascii(data)
    words = word_spans(data, offsets)
    hashes = SpanHasher(data)(words.starts, words.ends)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    joined = hashes * factors[0]
    for k in range(1, width):
        joined[:-k or None] += hashes[k:] * factors[k]
    joined = mix(joined)
    found = []
    for first, last in zip(words.bounds, words.bounds[1:]):
        if last - first >= width:
            found.append(np.unique(joined[first:last - width + 1]))
        else:
            short = (hashes[first:last] * factors[:last - first]).sum(dtype=np.uint64) + np.uint64(last - first)
            found.append(mix(np.array([short] if last > first else [], np.uint64)))
    return found


def super_minhash(sets: list[np.ndarray]) -> np.ndarray:
    """One row of SLOTS values per set; the share of equal slots estimates two sets' similarity."""
    sizes = np.array([len(s) for s in sets])
    best = np.full(len(sets) * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    items = np.concatenate([*sets, np.zeros(0, np.uint64)])
    row = np.repeat(np.arange(len(sets)), sizes)
    draw = mix(items ^ np.uint64(0xA0761D6478BD642F))
    step = (1 + (draw >> np.uint64(32)) % np.uint64(SLOTS - 1)).astype(np.int64)
    slot = ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)).astype(np.int64)
    for rank in range(SLOTS):
        if not len(items):
            break
        salt = np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        fraction = mix(items + salt) >> (np.uint64(64) - _FRACTION)
        np.minimum.at(best, row * SLOTS + slot, (np.uint64(rank) << _FRACTION) | fraction)
        unfinished = best.reshape(-1, SLOTS).max(axis=1) >= np.uint64(rank + 1) << _FRACTION
        on = unfinished[row]
        items, row, step, slot = items[on], row[on], step[on], (slot[on] + step[on]) % SLOTS
    return best.reshape(-1, SLOTS)


def band_rows(percent: int) -> int:
    """Most slots per band with which a link at the threshold is missed with a chance under MISSED."""
    similarity = percent / 100
    return max((r for r in range(1, SLOTS) if (1 - similarity ** r) ** (SLOTS // r) < MISSED), default=1)


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, digest, bands``; equal digests (128 bits) mean equal shingle sets."""
    rows = band_rows(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            slots = super_minhash(sets)[:, :SLOTS // rows * rows].reshape(len(sets), -1, rows)
            factors = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
            bands = mix((slots * factors).sum(axis=2, dtype=np.uint64) + np.arange(slots.shape[1], dtype=np.uint64))
            digests = [b"".join(mix(s ^ np.uint64(salt)).sum(dtype=np.uint64).tobytes() for salt in (17, 71)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel().view(np.int64)), slots.shape[1])
                 .cast(pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])

    return texts_of(docs).mapInArrow(sign, "doc_id long, n_shingles long, digest binary, bands array<long>")


def candidate_groups(signed: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component`` of the texts connected by shared bands."""
    keys = signed.select(F.explode("bands").alias("band"), "doc_id")
    shared = stored(keys.groupBy("band").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).where("n > 1")
                    .select("band", "low"), "bands")
    edges = keys.join(broadcast_if_small(shared), "band").select(F.col("doc_id").alias("a"), F.col("low").alias("b"))
    groups = connected_components(edges).withColumnRenamed("id", "doc_id")
    return groups.join(signed.select("doc_id", "n_shingles"), "doc_id")


def linked_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that it is connected with by links of at least ``percent`` similarity.

    Intersections come from a matrix product over the shingles that at least two
    sets share, a slab of columns at a time.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(n), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((n, n), np.float32)
    for first in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(column, [first, first + 2048])
        slab = np.zeros((n, 2048), np.float32)
        slab[owner[a:b], column[a:b] - first] = 1
        common += slab @ slab.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    root = np.arange(n)
    while True:
        lower = np.array([root[row].min() for row in linked])
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def confirmed_links(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b, whole``: enough confirmed links to connect all texts that links connect.

    A large group is dealt into blocks, and each pair of blocks is compared by
    one task, so a task's size is bounded. ``whole`` marks groups of one block,
    whose ``b`` is already the smallest text of the component.
    """
    blocks = F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_TEXTS)).cast("int")
    sizes = stored(groups.groupBy("component").agg(blocks.alias("blocks")), "group-sizes")
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    others = F.expr("filter(sequence(0, blocks - 1), x -> blocks = 1 or x <> own)")
    members = stored(groups.join(sizes, "component").withColumn("own", own)
                     .select("doc_id", "component", "blocks", "own", others.alias("others")), "members")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        sets = [s for part in text_slices(table.to_batches()) for s in shingle_sets(part.column("text"), width)]
        root = linked_components(sets, percent)
        linked = root != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[root[linked]], "whole": table["blocks"].to_numpy()[linked] == 1})

    return (texts_of(docs).join(broadcast_if_small(members), "doc_id")
            .select("doc_id", "text", "component", "blocks", "own", F.explode("others").alias("other"))
            .groupBy("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
            .applyInArrow(compare, "a long, b long, whole boolean"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two texts are linked when ``100 * |intersection| >= percent * |union|`` of
    their sets of ``width``-word shingles. ``component_id`` is the smallest
    ``doc_id`` reachable over links, itself included, and that document is kept.
    A null or empty text has no shingles and no links. Repeated texts are
    compared once.
    """
    signed = stored(signatures(docs, width, percent), "signatures")
    copies = stored(signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("digest", "first"), "equal-sets")
    members = stored(signed.join(broadcast_if_small(copies), "digest", "left")
                     .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "classes")
    first = signed.where("n_shingles > 0").join(broadcast_if_small(members.where("doc_id <> first").select("doc_id")),
                                                "doc_id", "left_anti")
    links = stored(confirmed_links(docs, candidate_groups(first), width, percent), "links")
    across = links.where("not whole")
    components = links.where("whole").select(F.col("a").alias("first"), F.col("b").alias("component_id"))
    if not across.isEmpty():
        components = components.unionByName(connected_components(across.select("a", "b"))
                                            .toDF("first", "component_id"))
    return (members.join(broadcast_if_small(stored(components, "components")), "first", "left")
            .withColumn("component_id", F.coalesce("component_id", "first"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of the whole ``documents`` table: three-word shingles, 85 percent."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)
