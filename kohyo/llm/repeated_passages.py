"""Remove passages that stand earlier in the corpus, by a run-length index.

A string of 100 bytes always holds one *anchor*: of its short substrings, the
one with the smallest hash. Equal strings hold equal anchors, so only stretches
of text around an anchor that occurs more than once can repeat. Stretches that
are equal as a whole are settled by their hashes. The others are brought together
by anchor, and a run-compressed Burrows-Wheeler transform over them tells every
repeated string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kohyo.llm.common import SpanHasher, broadcast_if_small, read_table, stored, text_slices, texts_of, utf8_bytes

LENGTH = 100          # bytes of a string that counts as repeated
ANCHOR = 24           # bytes of an anchor
INDEX_BYTES = 2 << 20    # text that one run-length index covers, about
_POSITION = np.uint64(26)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``row, start, windows, anchor, stretch``: each stretch of string starts that share an anchor.

    ``start`` counts from the row's first byte, ``windows`` is the number of
    string starts, ``anchor`` and ``stretch`` are hashes of the anchor and of all
    bytes that the strings cover.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hasher = SpanHasher(data)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = hasher(at, at + ANCHOR)
    least = (hashes >> _POSITION << _POSITION) | at.astype(np.uint64)  # ties go to the leftmost
    width, span = 1, LENGTH - ANCHOR + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = (least & np.uint64((1 << 26) - 1)).astype(np.int64)
    row = np.searchsorted(offsets, np.arange(n), side="right") - 1
    inside = np.arange(n) + LENGTH <= offsets[row + 1]
    change = np.ones(n, bool)
    change[1:] = (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(change)
    windows = np.diff(np.append(first, n))
    first, windows = first[inside[first]], windows[inside[first]]
    return (row[first], first - offsets[row[first]], windows, hashes[chosen[first]],
            hasher(first, first + windows + LENGTH - 1))


def suffix_array(symbols: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Order of all suffixes of parts that each end with symbol 0; an earlier part's end sorts first."""
    n, step = len(symbols), 7
    padded = np.append(symbols, np.zeros(step, symbols.dtype)).astype(np.uint64)
    key, ended = np.zeros(n, np.uint64), np.zeros(n, bool)
    for k in range(step):
        key = (key << np.uint64(9)) | np.where(ended, 0, padded[k:k + n])
        ended |= padded[k:k + n] == 0
    order = np.lexsort((np.where(ended, part, 0), key))
    new = np.ones(n, bool)  # where a group of suffixes starts that are equal so far
    new[1:] = (key[order[1:]] != key[order[:-1]]) | ended[order[1:]] | ended[order[:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while not new.all():
        places = np.flatnonzero(~(new & np.append(new[1:], True)))  # only groups of several are sorted again
        tied = order[places]
        tied = tied[np.lexsort((rank[tied + step], rank[tied]))]
        first, after = rank[tied], rank[tied + step]
        order[places] = tied
        new[places[1:]] = (first[1:] != first[:-1]) | (after[1:] != after[:-1])
        rank[tied] = np.maximum.accumulate(np.where(new[places], places, 0))
        step *= 2
    return order


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform with the text positions at both ends of each run boundary."""

    def __init__(self, symbols: np.ndarray, part: np.ndarray):
        self.symbols = symbols
        self.order = suffix_array(symbols, part)
        before = symbols[self.order - 1]
        heads = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
        self.run_heads, self.run_ends = self.order[heads], self.order[heads - 1]

    def matches(self) -> np.ndarray:
        """For each text position, how many symbols it shares with the suffix sorted just before it.

        Only at run heads does this length have to be measured, between the two
        sampled positions. From there it shrinks by one with each step through
        the text, so the rest is a running maximum.
        """
        a, b, length = self.run_heads.copy(), self.run_ends.copy(), np.zeros(len(self.run_heads), np.int64)
        open_ = np.arange(len(a))
        while len(open_):
            x, y = a[open_] + length[open_], b[open_] + length[open_]
            open_ = open_[(self.symbols[x] == self.symbols[y]) & (self.symbols[x] != 0)]
            length[open_] += 1
        reach = np.zeros(len(self.symbols), np.int64)
        reach[self.run_heads] = self.run_heads + length
        return np.maximum(np.maximum.accumulate(reach) - np.arange(len(reach)), 0)

    def repeated(self, length: int) -> np.ndarray:
        """Text positions whose next ``length`` symbols also start at a smaller position."""
        same = self.matches()[self.order] >= length
        same[0] = False
        groups = np.flatnonzero(~same)
        first = np.minimum.reduceat(self.order, groups)
        smallest = np.repeat(first, np.diff(np.append(groups, len(same))))
        return np.sort(self.order[self.order > smallest])


def _flat_lists(column: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Row number and fields of every struct in a column of lists."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes), [f.to_numpy(zero_copy_only=False) for f in column.flatten().flatten()]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        row, start, windows, anchor, stretch = anchors(*utf8_bytes(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)), batch.column("doc_id").take(pa.array(row)),
             pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
            ["anchor", "stretch", "doc_id", "start", "windows"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each document's open stretches."""
    for batch in text_slices(batches):
        data, offsets = utf8_bytes(batch.column("text"))
        row, (anchor, start, windows) = _flat_lists(batch.column("wanted"))
        sizes = windows.astype(np.int64) + LENGTH - 1
        ends = np.append(0, np.cumsum(sizes))
        taken = data[np.arange(ends[-1]) + np.repeat(offsets[row] + start - ends[:-1], sizes)]
        cut = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(taken)])
        yield pa.RecordBatch.from_arrays([pa.array(anchor), batch.column("doc_id").take(pa.array(row)), pa.array(start), cut],
                                         ["anchor", "doc_id", "start", "cut"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among stretches sorted by anchor, one index per run of whole anchors."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.column("cut").nbytes for b in held) >= INDEX_BYTES:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table["anchor"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on in the next batch
            if whole:
                yield _repeats_of(table.slice(0, whole))
            held = table.slice(whole).combine_chunks().to_batches()
    if held:
        yield _repeats_of(pa.Table.from_batches(held))


def _repeats_of(table: pa.Table) -> pa.RecordBatch:
    table = table.select(["doc_id", "start", "cut"]).sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
    cuts = table["cut"].to_pylist()
    ends = np.cumsum([len(cut) + 1 for cut in cuts])
    symbols = np.frombuffer(b"\0".join([*cuts, b""]), np.uint8).astype(np.int16) + 1
    symbols[ends - 1] = 0
    part = np.repeat(np.arange(len(cuts)), np.diff(ends, prepend=0))
    found = RunLengthIndex(symbols, part).repeated(LENGTH)
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(found) != 1) | (part[found[1:]] != part[found[:-1]])
    first, last = found[new], found[np.append(new[1:], True)[:len(new)]]
    owner = part[first]
    begin = table["start"].to_numpy()[owner] + first - np.append(0, ends)[owner]
    return pa.RecordBatch.from_arrays([pa.array(table["doc_id"].to_numpy()[owner]), pa.array(begin.astype(np.int32)),
                                       pa.array((begin + last - first + LENGTH).astype(np.int32))], ["doc_id", "start", "end"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end``: byte spans covered by 100-byte strings that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one. Spans of a document may overlap.
    """
    same = Window.partitionBy("anchor").orderBy("stretch", "doc_id", "start")
    whole = Window.partitionBy("anchor")
    seen = (texts_of(docs).mapInArrow(_stretches, "anchor long, stretch long, doc_id long, start int, windows int")
            .withColumn("copy", F.coalesce(F.lag("stretch").over(same) == F.col("stretch"), F.lit(False)))
            .withColumn("kinds", F.sum((~F.col("copy")).cast("int")).over(whole))
            .where("copy or kinds > 1"))
    seen = stored(seen.select("doc_id", "start", "windows", F.when(~F.col("copy"), F.col("anchor")).alias("anchor")), "stretches")
    copies = seen.where("anchor is null").select("doc_id", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))
    wanted = (seen.where("anchor is not null").groupBy("doc_id")
              .agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("wanted")))
    open_ = (texts_of(docs).join(wanted, "doc_id").mapInArrow(_cut_out, "anchor long, doc_id long, start int, cut binary")
             .repartition("anchor").sortWithinPartitions("anchor"))
    return copies.unionByName(open_.mapInArrow(_repeats, "doc_id long, start int, end int"))


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = utf8_bytes(batch.column("text"))
        row, (start, end) = _flat_lists(batch.column("spans"))
        depth = np.bincount(offsets[row] + start, minlength=len(data) + 1) - np.bincount(offsets[row] + end, minlength=len(data) + 1)
        covered = np.cumsum(depth)[:-1] > 0
        first = covered.copy()
        first[1:] &= ~covered[:-1]
        filled = offsets[:-1][np.diff(offsets) > 0]
        first[filled] = covered[filled]
        total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
        kept_ends = np.append(0, np.cumsum(~covered))[offsets].astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(kept_ends), pa.py_buffer(data[~covered])])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(total(covered)), pa.array(total(first)), kept],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: every whole text without its repeated bytes.

    Matches never cross documents and are judged on the input, not on what is
    left. A later copy of a whole text of 100 bytes or more loses everything. A
    null text counts as empty.
    """
    digests = stored(texts_of(docs).where(F.octet_length("text") >= LENGTH)
                     .select("doc_id", F.octet_length("text").alias("end"), F.sha2("text", 256).alias("digest")), "digests")
    firsts = stored(digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "firsts")
    copies = stored(digests.join(broadcast_if_small(firsts), "digest").where("doc_id <> first")
                    .select("doc_id", F.lit(0).alias("start"), "end"), "copies")
    new = texts_of(docs).join(broadcast_if_small(copies.select("doc_id")), "doc_id", "left_anti")
    spans = stored(repeated_spans(new).unionByName(copies), "spans")
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts_of(docs).join(lists, "doc_id", "left").mapInArrow(_remove, KEPT)


def without_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
