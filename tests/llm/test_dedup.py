"""Copies, near copies and repeated passages against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kohyo.llm import near_dedup, repeated_passages
from kohyo.llm.components import connected_components
from kohyo.llm.exact_dedup import exact_duplicates
from kohyo.llm.near_dedup import near_duplicates
from kohyo.llm.repeated_passages import without_repeats


def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def edited(spark):
    """Made-up texts: originals, copies with a few words changed, and unrelated ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    found = []
    for _ in range(12):
        original = [word() for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(8):
            copy = list(original)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            found.append(" ".join(copy))
    return spark.createDataFrame(list(enumerate(found)), "doc_id long, text string").cache()


@pytest.mark.parametrize("bits", [64, 3])
def test_exact_groups_also_when_fingerprints_clash(odd_docs, edited, bits):
    for docs in (odd_docs, edited):
        groups = defaultdict(list)
        for i, text in texts(docs).items():
            groups[re.sub("[ \t-\r]+", " ", text)].append(i)
        expected = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
        assert {tuple(r) for r in exact_duplicates(docs, bits).collect()} == expected


def near_brute(found, width, percent):
    sets = {}
    for i, text in found.items():
        words = text.encode().lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        before = dict(component)
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    component[a] = component[b] = min(component[a], component[b])
        if component == before:
            break
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("block", [2000, 5])
def test_near_groups_in_one_block_and_in_many(odd_docs, edited, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", block)
    for docs, width, percent in ((edited, 3, 85), (edited, 5, 80), (odd_docs, 3, 85)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width, percent).collect()}
        assert got == near_brute(texts(docs), width, percent)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 200 + i) for i in range(50)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in [100, *range(200, 250)]}


def passages_brute(found):
    seen, out = set(), {}
    for i in sorted(found):
        data = found[i].encode()
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                covered[at:at + 100] = True
            seen.add(data[at:at + 100])
        runs = int((np.diff(np.append(0, covered.astype(int))) == 1).sum())
        out[i] = (len(data), int(covered.sum()), runs, np.frombuffer(data, np.uint8)[~covered].tobytes())
    return out


@pytest.mark.parametrize("size", [1 << 21, 300])
def test_repeated_passages_with_large_and_small_indexes(odd_docs, edited, monkeypatch, size):
    monkeypatch.setattr(repeated_passages, "INDEX_BYTES", size)
    for docs in (odd_docs, edited):
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()}
        assert got == passages_brute(texts(docs))


def test_empty_tables(no_docs):
    for found in (exact_duplicates(no_docs), near_duplicates(no_docs), without_repeats(no_docs)):
        assert found.count() == 0
