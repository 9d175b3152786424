"""Repeated stretches of words against a plain count of all windows."""

import random
from collections import Counter

import pytest

from kohyo.llm.repeated_windows import WINDOW, without_repeated_windows


def kept_by_definition(texts):
    """``n_words, n_removed, kept`` from a count of every window of the corpus."""
    words = {i: (text or "").encode().split() for i, text in texts.items()}
    windows = lambda w: [tuple(w[k:k + WINDOW]) for k in range(len(w) - WINDOW + 1)]
    seen = Counter(window for w in words.values() for window in windows(w))
    expected = {}
    for i, w in words.items():
        gone = {k + j for k, window in enumerate(windows(w)) if seen[window] > 1 for j in range(WINDOW)}
        expected[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return expected


@pytest.fixture(scope="module")
def passages(spark):
    """Made-up texts that share passages of 30 to 60 words, with copies, edited copies and texts that repeat themselves."""
    rng = random.Random(3)
    make = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    shared, texts = [make(n) for n in (30, 34, 35, 36, 60)], []
    for _ in range(60):
        parts = [part for _ in range(3) for part in (make(rng.randrange(40)), rng.choice(shared))]
        texts.append([word for part in parts for word in part])
    texts += [texts[0], texts[0][:50] + ["new"] + texts[0][51:], make(20) * 4, ["a"] * 34, ["b"] * 35, ["c"] * 36, ["d", "e"] * 18]
    return spark.createDataFrame([(i, "  ".join(text)) for i, text in enumerate(texts, 100)], "doc_id long, text string")


@pytest.mark.parametrize("largest_sketch", [30, 4])
def test_removed_words_match_a_full_count_however_full_the_sketch_is(passages, odd_docs, largest_sketch):
    docs = passages.unionByName(odd_docs.select("doc_id", "text"))
    found = {r.doc_id: tuple(r)[1:] for r in without_repeated_windows(docs, largest_sketch).collect()}
    assert found == kept_by_definition({r.doc_id: r.text for r in docs.collect()})


def test_an_empty_table_gives_an_empty_result(no_docs):
    assert without_repeated_windows(no_docs).count() == 0
