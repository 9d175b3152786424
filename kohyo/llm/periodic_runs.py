"""Find stretches of words that repeat with a fixed period, and collapse them to one period.

Seed and extend: a run of period q matches itself shifted by q words, over at
least ``overlap(q)`` words. Word groups of that length are indexed per text, two
successive occurrences of a group are a seed, and their distance is the lag at
which the match is extended both ways. Seeds inside a match of the same lag that
is already known are skipped, so each run is extended once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kohyo.llm.common import SpanHasher, Words, join_words, text_slices, texts_of, utf8_bytes, word_hashes, word_spans

PERIODS = 4    # times that a run holds its period, at least
SHORTEST = 6   # words of the shortest run
RUNS = "array<struct<start:long,length:long,period:long>>"


def shortest_run(period: int) -> int:
    return max(SHORTEST, PERIODS * period)


def overlap(period: int) -> int:
    """Words over which the shortest run of a period matches itself one period later."""
    return shortest_run(period) - period


def seeds(hashes: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``lag, positions`` in rising order: word groups whose next occurrence in the same text is ``lag`` words on.

    Periods are dealt into classes. The word groups of a class are as long as the
    overlap of its shortest period and at most one word shorter than its longest
    period. Inside a run, such a group cannot come back before one full period:
    the run would then have a smaller period. So every run gets seeds at its
    smallest period, and successive occurrences are enough. A group that comes
    back begins with a shorter one that does, so each class looks only at places
    that the class before it found.
    """
    hasher = SpanHasher(hashes)
    at, least = np.arange(len(hashes)), 1
    while len(at):
        group = overlap(least)
        most = group + 1
        at = at[at + group <= len(hashes)]
        at = at[row[at + group - 1] == row[at]]
        keys = hasher(at, at + group)
        order = np.argsort(keys, kind="stable")
        here, after = at[order[:-1]], at[order[1:]]
        same = (keys[order[:-1]] == keys[order[1:]]) & (row[here] == row[after])
        here, after = here[same], after[same]
        lag = after - here
        fits = (lag >= least) & (lag <= most)
        found, lag = here[fits], lag[fits]
        order = np.lexsort((found, lag))
        found, lag = found[order], lag[order]
        cuts = np.flatnonzero(np.diff(lag)) + 1
        for part in np.split(np.arange(len(lag)), cuts) if len(lag) else []:
            yield int(lag[part[0]]), found[part]
        at, least = np.union1d(here, after), most + 1


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning of two equally long arrays, read in growing pieces."""
    done, step = 0, 64
    while done < len(a):
        differ = np.flatnonzero(a[done:done + step] != b[done:done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 2
    return len(a)


def runs_of(hashes: np.ndarray, words: Words) -> np.ndarray:
    """Columns ``row, start, length, period`` of all runs, by row, start and period; ``start`` counts from the row's first word."""
    row, bounds, found = words.rows(), words.bounds, []
    for lag, places in seeds(hashes, row):
        next_seed = 0
        while next_seed < len(places):
            at = places[next_seed]
            first, last = bounds[row[at]], bounds[row[at] + 1] - lag
            begin = at - _matching(hashes[first:at][::-1], hashes[first + lag:at + lag][::-1])
            covered = at + _matching(hashes[at:last], hashes[at + lag:last + lag])
            if covered - begin + lag >= shortest_run(lag):
                found.append((row[at], begin - first, covered - begin + lag, lag))
            next_seed = max(next_seed + 1, int(np.searchsorted(places, covered)))
    found = np.array(sorted(found, key=lambda run: (run[0], run[1], run[3])), np.int64)
    return found.reshape(-1, 4)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = utf8_bytes(batch.column("text"))
        words = word_spans(data, offsets)
        row, start, length, period = runs_of(word_hashes(data, words), words).T
        n = len(words.starts) + 1
        first = words.bounds[row] + start
        dropped = np.cumsum(np.bincount(first + period, minlength=n) - np.bincount(first + length, minlength=n))[:-1] > 0
        runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
        of_row = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(of_row, runs),
                                          join_words(data, words, ~dropped).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed``: every whole text's runs, and its words without their repetition.

    A run is a stretch of words with smallest period q that no neighbouring word
    continues, at least ``max(6, 4 * q)`` words long; runs are listed by start, then
    period. ``collapsed`` leaves out the words of a run after its first q, and joins
    the others by one space. Words are separated by ASCII white space. A null text
    counts as empty and has no runs; only ``doc_id`` and ``text`` are read; an empty
    table gives an empty result.
    """
    return texts_of(docs).mapInArrow(_collapse, f"doc_id long, runs {RUNS}, collapsed string")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most repetitions, and digests of all runs and of the collapsed text.

    Repetitions are compared as exact fractions; of equals the first run counts.
    ``exponent_milli`` is a thousand times the repetitions, rounded down.
    """
    stronger = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (periodic_runs(docs).withColumn("top", F.reduce("runs", F.get("runs", F.lit(0)), stronger))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.expr("(1000 * top.length) div top.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
