"""Phrases whose words stand together more often than chance, per language.

A phrase counts only if it occurs often enough. The first passes find candidates
with Misra-Gries summaries: phrases are dealt into parts by hash, and each part
keeps a bounded number of counters. When it has too many, all lose the same
amount and the empty ones go. That amount is added up and stays below the
threshold, so every frequent phrase survives. The last pass counts the survivors
exactly, and everything after it works on frequent phrases alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kohyo.llm.common import (SpanHasher, broadcast_if_small, collect_bits, has_bits, lower_ascii, mix, read_table, stored,
                              text_slices, utf8_bytes, word_hashes, word_spans)


FREQUENT = 100          # occurrences that make a phrase a candidate
LONGEST = 5             # words of a phrase
REPORTED = 2000         # phrases returned for each language
CAPACITY = 1 << 17      # counters of one part
HELD = 1 << 21          # counters that a task keeps before it sends them on
LARGEST_FILTER = 30     # power of two of the most bits that mark surviving phrases, 128 MB
_BREAK = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
_BETWEEN = _BREAK | np.isin(np.arange(256), [*b" \t"])


class PhraseText:
    """The words of a batch of texts, and the phrases of any length that stay within one piece of text."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = utf8_bytes(batch.column("text"))
        self.data = lower_ascii(data)
        self.words = word_spans(self.data, offsets, _BETWEEN)
        self.row = self.words.rows()
        self.piece = np.append(0, np.cumsum(_BREAK[data]))[self.words.starts] + self.row  # changes with every break and text
        names, starts = utf8_bytes(batch.column("lang"))
        self.lang = SpanHasher(names)(starts[:-1], starts[1:])[self.row]
        self.hasher = SpanHasher(word_hashes(self.data, self.words))

    def phrases(self, length: int) -> np.ndarray:
        """First words of all phrases of ``length`` words."""
        n = max(len(self.row) - length + 1, 0)
        return np.flatnonzero(self.piece[:n] == self.piece[length - 1:])

    def keys(self, first: np.ndarray, length: int) -> np.ndarray:
        """Hashes of phrases together with their language."""
        return mix(self.hasher(first, first + length) + self.lang[first] * np.uint64(2 * length + 1))

    def written(self, first: np.ndarray, length: np.ndarray) -> pa.Array:
        """Phrases with one space between words."""
        sizes = self.words.ends - self.words.starts + 1
        ends = np.append(0, np.cumsum(sizes))
        spaced = np.append(self.data, np.uint8(32))[np.arange(ends[-1]) + np.repeat(self.words.starts - ends[:-1], sizes)]
        spaced[ends[1:] - 1] = 32
        sizes = ends[first + length] - 1 - ends[first]
        bounds = np.append(0, np.cumsum(sizes))
        taken = spaced[np.arange(bounds[-1]) + np.repeat(ends[first] - bounds[:-1], sizes)]
        return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(taken)]).cast(pa.string())


def _bit_positions(keys: np.ndarray, power: int) -> list[np.ndarray]:
    return [(mix(keys + np.uint64(seed)) >> np.uint64(64 - power)).astype(np.int64) for seed in (1, 2)]


def _survived(bits: np.ndarray, keys: np.ndarray, power: int) -> np.ndarray:
    first, second = _bit_positions(keys, power)
    return has_bits(bits, first) & has_bits(bits, second)


def added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


class Summary:
    """Misra-Gries counters of one part: a key's true count is at most its counter plus ``lost``."""

    def __init__(self, capacity: int, frequent: int):
        self.capacity, self.frequent, self.lost = capacity, frequent, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > self.capacity:
            self.settle()

    def settle(self) -> None:
        """Add what waits, then cut down to the capacity unless a frequent key could get lost by it."""
        parts = [(self.keys, self.counts), *self.waiting]
        self.keys, self.counts = added(*(np.concatenate(column) for column in zip(*parts)))
        self.waiting = []
        if len(self.keys) > self.capacity:
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.lost + cut < self.frequent:
                self.lost += cut
                left = self.counts > cut
                self.keys, self.counts = self.keys[left], self.counts[left] - cut

    def survivors(self) -> np.ndarray:
        self.settle()
        return self.keys[self.counts + self.lost >= self.frequent]


def _partial_counts(lengths: range, parts: int, bits, power: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of a task's phrases, one row for each part; phrases of more than two words only if all their word pairs survived."""
    def send(held: list) -> pa.RecordBatch:
        keys, counts = (np.concatenate(column) for column in zip(*held))
        keys, counts = added(keys, counts)
        part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)  # rises with the key
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
        bounds = np.append(first, len(part)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(bounds, pa.array(column)) for column in (keys.view(np.int64), counts)]
        return pa.RecordBatch.from_arrays([pa.array(part[first].astype(np.int64)), *lists], ["part", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in text_slices(batches):
            text = PhraseText(batch)
            pairs = None
            if bits is not None:
                pairs = np.zeros(len(text.row), bool)
                first = text.phrases(2)
                pairs[first] = _survived(bits.value, text.keys(first, 2), power)
            for length in lengths:
                first = text.phrases(length)
                for step in range(length - 1 if pairs is not None else 0):
                    first = first[pairs[first + step]]
                held.append(np.unique(text.keys(first, length), return_counts=True))
                size += len(held[-1][0])
            if size > HELD:
                yield send(held)
                held, size = [], 0
        if size:
            yield send(held)
    return count


def _merge_parts(capacity: int, frequent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Surviving keys of parts that arrive one after the other."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = None, Summary(capacity, frequent)
        for batch in batches:
            for i in range(batch.num_rows):
                if batch["part"][i].as_py() != part:
                    yield pa.RecordBatch.from_arrays([pa.array(summary.survivors().view(np.int64))], ["key"])
                    part, summary = batch["part"][i].as_py(), Summary(capacity, frequent)
                summary.merge(batch["keys"][i].values.to_numpy().view(np.uint64), batch["counts"][i].values.to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(summary.survivors().view(np.int64))], ["key"])
    return merge


def _keys_to_bits(power: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(_bit_positions(keys, power)))], ["bit"])
    return place


def _exact_counts(bits, power: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of surviving phrases; the empty phrase counts all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text = PhraseText(batch)
            keys, firsts, lengths = [], [], []
            for length in range(1, LONGEST + 1):
                first = text.phrases(length)
                key = text.keys(first, length)
                left = _survived(bits.value, key, power)
                keys.append(key[left])
                firsts.append(first[left])
                lengths.append(np.full(left.sum(), length))
            _, at, seen = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
            first, length = np.concatenate(firsts)[at], np.concatenate(lengths)[at]
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(text.row[first])), text.written(first, length), pa.array(seen)],
                                             ["lang", "phrase", "seen"])
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([""] * batch.num_rows), pa.array(np.diff(text.words.bounds))],
                                             ["lang", "phrase", "seen"])
    return count


def frequent_phrases(docs: DataFrame, frequent: int = FREQUENT, capacity: int = CAPACITY) -> DataFrame:
    """``lang, phrase, f``: exact counts of all phrases of up to five words with ``f >= frequent``, and of all words as phrase ``''``.

    A part holds at most half of ``capacity * frequent`` phrases, so its summary
    seldom needs more counters than planned. Words and word pairs come first;
    longer phrases enter the second summary only if all their word pairs survived.
    Survivors reach the tasks as a bit set of bounded size: if it gets full, more
    phrases are counted exactly than needed, and the result stays the same.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = (docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // 2  # at most
    found, bits, power = None, None, 0
    for lengths in (range(1, 3), range(3, LONGEST + 1)):
        parts = 1 + 2 * len(lengths) * words // (capacity * frequent)
        counted = docs.mapInArrow(_partial_counts(lengths, parts, bits, power), "part long, keys array<long>, counts array<long>")
        level = stored(counted.repartition("part").sortWithinPartitions("part").mapInArrow(_merge_parts(capacity, frequent), "key long"), "survivors")
        found = level if found is None else found.unionByName(level)
        power = min(max((32 * found.count()).bit_length(), 16), LARGEST_FILTER)
        bits = spark.sparkContext.broadcast(collect_bits(found.mapInArrow(_keys_to_bits(power), "bit long"), power))
    exact = docs.mapInArrow(_exact_counts(bits, power), "lang string, phrase string, seen long")
    return stored(exact.groupBy("lang", "phrase").agg(F.sum("seen").alias("f")).where((F.col("f") >= frequent) | (F.col("phrase") == "")), "phrases")


def _inner(words: str, shortest: int) -> str:
    """SQL for all shorter phrases of ``shortest`` words or more inside a phrase."""
    return (f"flatten(transform(sequence({shortest}, size({words}) - 1), k -> "
            f"transform(sequence(1, size({words}) - k + 1), i -> array_join(slice({words}, i, k), ' '))))")


def collocations(docs: DataFrame, frequent: int = FREQUENT, reported: int = REPORTED, capacity: int = CAPACITY) -> DataFrame:
    """Each language's first ``reported`` collocations: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z), cut at ``. , ; : ! ?`` and line breaks, and split
    at spaces and tabs. Phrases of two to five words with ``a >= frequent``
    occurrences are candidates. Cut in two, with parts that occur ``l`` and ``r``
    times among ``n`` words, a phrase scores ``floor(1000 * a * n / (l * r))`` at its
    weakest cut. A phrase that a longer candidate always surrounds is left out.
    Ties go to more occurrences, then to the phrase's byte order. A null text
    counts as empty and a null ``lang`` as ``und``; an empty table gives no rows.
    """
    found = frequent_phrases(docs, frequent, capacity)
    total = found.where("phrase = ''").select("lang", F.col("f").alias("n"))
    found = found.where("phrase <> ''")
    phrases = found.where("contains(phrase, ' ')").withColumnRenamed("f", "a").withColumn("words", F.split("phrase", " "))
    around = (phrases.where("size(words) > 2").select("lang", F.explode(F.expr(f"array_distinct({_inner('words', 2)})")).alias("phrase"), F.col("a").alias("around"))
              .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    cuts = (phrases.join(around, ["lang", "phrase"], "left").where("around is null or around < a")
            .select("lang", "phrase", "words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
            .withColumn("first", F.expr("array_join(slice(words, 1, k), ' ')")).withColumn("rest", F.expr("array_join(slice(words, k + 1, 5), ' ')"))
            .join(found.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
            .join(found.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
            .join(broadcast_if_small(total), "lang"))
    exact = {name: f"cast({name} as decimal(19,0))" for name in "anlr"}
    score = F.expr("(1000 * {a} * {n}) div ({l} * {r})".format(**exact))
    weakest = (cuts.withColumn("score", score).groupBy("lang", "phrase")
               .agg(F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("cut")).select("lang", "phrase", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of the whole ``documents`` table."""
    return collocations(read_table(spark, folder, "documents"))
