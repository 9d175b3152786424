"""Shared helpers: reading a corpus, stored intermediate tables, size-checked broadcasts, text bytes."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from kohyo.session import fresh_output_dir

BROADCAST_ROWS = 100_000  # rows of narrow keys that are safe to copy to every task
SLICE_BYTES = 1 << 20     # text handled at a time inside a task
ASCII_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text read as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage for good: a lost executor costs no recomputation, and the
    table's true size is known to the planner.
    """
    spark = df.sparkSession
    path = fresh_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when a stored, narrow table has at most ``rows`` rows; else leave a shuffle join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def collect_bits(positions: DataFrame, power: int) -> np.ndarray:
    """A bit set of ``2 ** power`` bits, set at the non-negative numbers of the only column; built by Spark in pages of 4 KB."""
    bit = F.col(positions.columns[0]) + 1
    pages = (positions.groupBy(F.call_function("bitmap_bucket_number", bit).alias("page"))
             .agg(F.call_function("bitmap_construct_agg", F.call_function("bitmap_bit_position", bit)).alias("bits")))
    found = np.zeros(max(1 << power >> 3, 4096), np.uint8)
    for page, bits in pages.toLocalIterator():
        found[(page - 1) * 4096:page * 4096] = np.frombuffer(bits, np.uint8)
    return found


def has_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (bits[positions >> 3] >> (positions & 7).astype(np.uint8) & 1).astype(bool)


def release_memory() -> None:
    """Give freed memory back to the system, so that an idle Python worker leaves it to the next stage."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into zero-copy pieces of at most ``limit`` text bytes, one row at least."""
    for batch in batches:
        texts = batch.column("text")
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last
    release_memory()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and where each row begins (one more entry than rows)."""
    texts = texts.cast(pa.string())
    starts = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


@dataclass
class Words:
    """Word spans of many texts: byte ``starts`` and ``ends``; row r owns words ``bounds[r]:bounds[r + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = ASCII_SPACE) -> Words:
    """Maximal runs of non-separator bytes; a run never crosses from one text into the next."""
    inside = ~separator[data]
    begin, finish = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    finish[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    begin[filled] = inside[filled]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    finish[last] = inside[last]
    starts = np.flatnonzero(begin)
    return Words(starts, np.flatnonzero(finish) + 1, np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    return SpanHasher(data)(words.starts, words.ends)


def join_words(data: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by one space."""
    row = words.rows()[kept]
    led = np.ones(len(row), bool)  # words with another one before them in their row
    led[:1] = False
    led[1:] &= row[1:] == row[:-1]
    sizes = (words.ends - words.starts)[kept] + led
    ends = np.append(0, np.cumsum(sizes))
    joined = data[np.arange(ends[-1]) + np.repeat(words.starts[kept] - led - ends[:-1], sizes)]
    joined[ends[:-1][led]] = 32
    bounds = ends[np.searchsorted(row, np.arange(len(words.bounds)))].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(words.bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(joined)])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of a multiply-xorshift hash)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of arbitrary byte spans of one buffer, from a running polynomial sum.

    With ``S[i] = sum(code[b_j] * B**j, j < i)`` a span's hash is
    ``(S[end] - S[start]) * B**-start``: equal bytes give equal hashes wherever they stand.
    """

    BASE = 0x5851F42D4C957F2D
    _powers: tuple[np.ndarray, np.ndarray] | None = None

    def __init__(self, data: np.ndarray):
        """``data`` holds bytes, or 64-bit hashes of larger items such as words."""
        power, self.inverse = self._tables(len(data) + 1)
        if data.dtype == np.uint8:
            data = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[data]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * power[:len(data)], out=self.sums[1:])

    @classmethod
    def _tables(cls, length: int) -> tuple[np.ndarray, np.ndarray]:
        if cls._powers and length <= len(cls._powers[0]):
            return cls._powers
        tables = []
        for base in (cls.BASE, pow(cls.BASE, -1, 1 << 64)):
            steps = np.full(max(length, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        if length <= SLICE_BYTES + 1:  # tables for a single longer text are not kept
            cls._powers = tuple(tables)
        return tuple(tables)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])
