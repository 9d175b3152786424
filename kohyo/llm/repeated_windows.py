"""Remove stretches of 35 words that stand more than once in the corpus, behind a count-min sketch.

Windows that overlap mostly share an *anchor*: of a window's eight-word groups,
the one with the smallest hash. Equal windows have equal anchors at the same
place, so an anchor occurs at least as often as each of its windows, and one
counter serves about fourteen of them. A first pass counts anchors in a count-min
sketch, which never counts too few. Only windows whose anchor the sketch holds for
repeated are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from kohyo.llm.common import (SpanHasher, Words, collect_bits, has_bits, join_words, mix, read_table, stored, text_slices, texts_of,
                              utf8_bytes, word_hashes, word_spans)

WINDOW = 35             # words of a stretch that counts as repeated
GROUP = 8               # words of an anchor
BYTES_PER_COUNTER = 8   # text for which the sketch gets one counter
LARGEST_SKETCH = 30     # power of two of its most counters; one bit each goes to every task, 128 MB
SEEDS = (np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9E6C63D0876A9A99))  # one for each row of the sketch


def anchored_stretches(hashes: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``first, windows, anchor``: runs of window starts with the same anchor, and the anchor's hash.

    Of equal hashes the leftmost counts, so an anchor only ever moves on with its
    window, and each place in the text is the anchor of one run.
    """
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(hashes) - GROUP + 1)
    least = SpanHasher(hashes)(at, at + GROUP)
    width, span = 1, WINDOW - GROUP + 1
    while width < span:
        step = min(width, span - width)
        at = np.where(least[:-step] <= least[step:], at[:-step], at[step:])
        least = np.minimum(least[:-step], least[step:])
        width += step
    row = words.rows()
    inside = row[:n] == row[WINDOW - 1:]
    new = np.ones(n, bool)
    new[1:] = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, n))
    return first[inside[first]], windows[inside[first]], least[first[inside[first]]]


def counters(anchor: np.ndarray, power: int) -> list[np.ndarray]:
    """The counter of each anchor in every row of a sketch with ``2 ** power`` counters."""
    half = np.uint64(power - 1)
    return [(mix(anchor ^ seed) >> (np.uint64(64) - half)).astype(np.int64) + (i << int(half)) for i, seed in enumerate(SEEDS)]


def _count(power: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = utf8_bytes(batch.column("text"))
            words = word_spans(data, offsets)
            anchor = anchored_stretches(word_hashes(data, words), words)[2]
            counter, seen = np.unique(np.concatenate(counters(anchor, power)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(counter), pa.array(seen)], ["counter", "seen"])
    return count


def repeated_counters(docs: DataFrame, power: int) -> np.ndarray:
    """The merged sketch, as one bit for each counter: whether it counted two anchors or more.

    Tasks send the counters that they used; the sums are as exact as if one task
    had kept the sketch. Only the bits reach the driver.
    """
    sums = docs.mapInArrow(_count(power), "counter long, seen long").groupBy("counter").agg(F.sum("seen").alias("seen"))
    return collect_bits(sums.where("seen > 1").select("counter"), power)


def _open_windows(sketch, power: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for batch in text_slices(batches):
            data, offsets = utf8_bytes(batch.column("text"))
            words = word_spans(data, offsets)
            hashes = word_hashes(data, words)
            first, windows, anchor = anchored_stretches(hashes, words)
            repeated = np.ones(len(first), bool)
            for counter in counters(anchor, power):
                repeated &= has_bits(bits, counter)
            first, windows, anchor = first[repeated], windows[repeated], anchor[repeated]
            ends = np.append(0, np.cumsum(windows))
            at = np.arange(ends[-1]) + np.repeat(first - ends[:-1], windows)
            keys = SpanHasher(hashes)(at, at + WINDOW)
            row = np.searchsorted(words.bounds, first, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), batch.column("doc_id").take(pa.array(row)), pa.array((first - words.bounds[row]).astype(np.int32)),
                 pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(keys.view(np.int64)))], ["anchor", "doc_id", "start", "windows"])
    return look


def repeated_windows(docs: DataFrame, largest_sketch: int = LARGEST_SKETCH) -> DataFrame:
    """``doc_id, start, windows, repeated``: stretches of repeated window starts, less those marked as not repeated.

    The sketch grows with the text up to a fixed size. From there on more anchors
    look repeated than are, so they are then counted exactly, in rows of a few
    bytes, before their windows are compared. Windows are compared by anchor and own
    hash, 128 bits together. A window that turns out single is sent back by its
    place: there are far fewer of these than of repeated ones, and a key that
    very many windows share is summed up before the shuffle.
    """
    spark, texts = docs.sparkSession, texts_of(docs)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    power = min(max((size // BYTES_PER_COUNTER).bit_length(), 16), largest_sketch)
    sketch = spark.sparkContext.broadcast(repeated_counters(texts, power))
    found = stored(texts.mapInArrow(_open_windows(sketch, power), "anchor long, doc_id long, start int, windows array<long>"), "open-windows")
    sketch.unpersist()
    if power == largest_sketch:
        anchors = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
        found = stored(found.join(anchors, "anchor", "left_semi"), "open-windows")
    single = (found.select("anchor", "doc_id", "start", F.posexplode("windows").alias("nth", "window"))
              .groupBy("anchor", "window").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min(F.expr("start + nth")).alias("start"))
              .where("n = 1").select("doc_id", "start", F.lit(1).alias("windows"), F.lit(False).alias("repeated")))
    return found.select("doc_id", "start", F.size("windows").alias("windows"), F.lit(True).alias("repeated")).unionByName(single)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = utf8_bytes(batch.column("text"))
        words = word_spans(data, offsets)
        spans = batch.column("spans")
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(spans).fill_null(0).to_numpy(zero_copy_only=False))
        start, windows, repeated = (field.to_numpy(zero_copy_only=False) for field in spans.flatten().flatten())
        start, n = start + words.bounds[row], len(words.starts) + 1
        open_ = np.zeros(n, np.int64)
        np.add.at(open_, start[repeated], 1)
        np.subtract.at(open_, (start + windows)[repeated], 1)
        starts = np.cumsum(open_) > 0
        starts[start[~repeated]] = False
        starts = np.flatnonzero(starts)
        covered = np.cumsum(np.bincount(starts, minlength=n) - np.bincount(starts + WINDOW, minlength=n))[:-1] > 0
        removed = np.diff(np.append(0, np.cumsum(covered))[words.bounds])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(removed),
                                          join_words(data, words, ~covered).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def without_repeated_windows(docs: DataFrame, largest_sketch: int = LARGEST_SKETCH) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: every whole text without the words that a repeated window covers.

    A window is 35 successive words of one text, separated by ASCII white space,
    and is repeated if the same words start anywhere else, in the same text too;
    all copies go. Windows are judged on the input, not on what is left. ``kept``
    joins the other words by one space. Shorter texts and null texts lose nothing;
    only ``doc_id`` and ``text`` are read; an empty table gives an empty result.
    """
    spans = repeated_windows(docs, largest_sketch).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "repeated")).alias("spans"))
    return texts_of(docs).join(spans, "doc_id", "left").mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept string")


def repeated_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated windows of the whole ``documents`` table: ``doc_id, n_words, n_removed, kept_sha256``."""
    return without_repeated_windows(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
