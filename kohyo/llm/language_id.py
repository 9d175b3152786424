"""Language identification by cross-parsing entropy.

A suffix automaton per language holds every substring of a sample of its
labelled text. A text is parsed greedily into the longest phrases that a
language's automaton knows; the fewer phrases it takes, relative to what that
language's own text takes, the closer the language. The smallest ratio wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kohyo.llm.common import lower_ascii, read_table, text_slices, utf8_bytes

SAMPLE_DOCS = 60      # labelled documents per language; a third of them only sets the language's own rate
SAMPLE_CHARS = 800    # characters taken from each, anywhere in its text
BLOCK = 1024          # bytes parsed in one go; a phrase ends with its block
UNKNOWN = "und"


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes with each run of ASCII non-letters as one space, and the rows' new offsets."""
    data = lower_ascii(data)
    data[~(((data >= 97) & (data <= 122)) | (data >= 128))] = 32
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
        last = new
    return moves


@dataclass
class LanguageModel:
    """All automata in one table: entry ``state * alphabet + symbol`` is twice the next entry row, odd if a phrase began."""

    languages: list[str]
    codes: np.ndarray    # byte to symbol
    alphabet: int
    table: np.ndarray
    roots: np.ndarray
    rates: np.ndarray    # phrases per byte that each language needs for its own text

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases that each text (row) takes under each language (column)."""
        sizes = np.diff(offsets)
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(sizes)), blocks)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = offsets[owner] + nth * BLOCK
        lengths = np.minimum(BLOCK, offsets[owner + 1] - starts)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, owner = starts[order], lengths[order], owner[order]
        coded = self.codes[data]
        state = np.repeat(self.roots[:, None], len(starts), axis=1)
        counts = np.ones(state.shape, np.int32)
        active = np.searchsorted(-lengths, -np.arange(BLOCK), side="left")  # blocks longer than each step
        for step in range(int(lengths[0]) if len(lengths) else 0):
            n = active[step]
            move = self.table[state[:, :n] + coded[starts[:n] + step]]
            counts[:, :n] += move & 1
            state[:, :n] = move >> 1
        return np.stack([np.bincount(owner, row, len(sizes)) for row in counts], axis=1)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the closest language, and its share of closeness among all, between 0 and 1."""
        data, offsets = symbols(data, offsets)
        ratio = self.phrases(data, offsets) / np.maximum(np.diff(offsets), 1)[:, None] / self.rates
        best = ratio.argmin(axis=1)
        closeness = (ratio.min(axis=1)[:, None] / np.maximum(ratio, 1e-9)) ** 8
        return best, 1 / np.maximum(closeness.sum(axis=1), 1)


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """Build the automata from at most SAMPLE_DOCS excerpts per language; None without labelled text.

    ``labelled`` has ``doc_id, text, lang``. Equal texts count once, so that no text
    serves both an automaton and the rate it is measured by. The sample, and where in
    its text each excerpt begins, are drawn by a hash of ``doc_id``, so they are the
    same on every run.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .groupBy(F.xxhash64("text")).agg(F.min(F.struct("doc_id", "lang")).alias("first")).select("first.*")
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= SAMPLE_DOCS))
    begins = F.pmod(F.xxhash64("doc_id", F.lit("excerpt")), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    sample = (labelled.join(F.broadcast(chosen), ["doc_id", "lang"])
              .select("lang", "nth", F.substring("text", begins.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"))
              .orderBy("lang", "nth").collect())
    if not sample:
        return None
    languages = sorted({row.lang for row in sample})
    learned, own = {}, {}
    for language in languages:
        texts = []
        for row in (row for row in sample if row.lang == language):
            data = np.frombuffer(row.text.encode(), np.uint8)
            texts.append(symbols(data, np.array([0, len(data)]))[0].tobytes())
        held = texts[::3] if len(texts) > 2 else texts
        learned[language] = suffix_automaton(b"\0".join([t for i, t in enumerate(texts) if i % 3] or texts))
        own[language] = b" ".join(held)
    seen = sorted({symbol for moves in learned.values() for symbol in moves[0]} - {0})
    codes = np.zeros(256, np.int32)  # 0: never seen, a phrase of its own
    codes[seen] = np.arange(1, len(seen) + 1)
    alphabet = len(seen) + 1
    tables, roots, size = [], [], 0
    for language in languages:
        moves = learned[language]
        start = np.full(alphabet, size * alphabet, np.int32)
        for symbol, target in moves[0].items():
            start[codes[symbol]] = (size + target) * alphabet
        start[0] = size * alphabet
        table = np.repeat((start * 2 + 1)[None, :], len(moves), axis=0)
        for state, out in enumerate(moves):
            for symbol, target in out.items():
                if symbol:
                    table[state, codes[symbol]] = (size + target) * alphabet * 2
        tables.append(table)
        roots.append(size * alphabet)
        size += len(moves)
    model = LanguageModel(languages, codes, alphabet, np.concatenate(tables).ravel(), np.array(roots, np.int32),
                          np.ones(len(languages)))
    rates = []
    for k, language in enumerate(languages):
        data = np.frombuffer(own[language], np.uint8)
        rates.append(model.phrases(data, np.array([0, len(data)]))[0, k] / len(data))
    model.rates = np.array(rates)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score``; only ``text`` is read for a prediction.

    ``lang_pred`` is ``und`` with score 0 where the text is null, has no letter,
    or nothing was learned. Equal ratios go to the language that is first in
    alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_slices(batches, 4 << 20):
            best, score = model.predict(*utf8_bytes(batch.column("text").fill_null("")))
            names = pa.array(np.array(model.languages, object)[best], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("letters"), names, pa.array(score)],
                                             ["doc_id", "letters", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return (docs.select("doc_id", "text", letters.alias("letters"))
            .mapInArrow(identify, "doc_id long, letters boolean, lang_pred string, score double")
            .select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score")))


def held_out_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` with every fifth document (by CRC-32 of its ID) kept from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the whole ``documents`` table."""
    return held_out_languages(read_table(spark, folder, "documents"))
