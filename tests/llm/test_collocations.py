"""Collocations against plain counts of every phrase."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kohyo.llm.collocations import Summary, collocations


def by_definition(rows, frequent, reported):
    """All columns of the result, from counts of every phrase of every text."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= frequent}
        inside = defaultdict(int)
        for p, a in kept.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], a)
        scored = []
        for p, a in kept.items():
            if inside[p] < a:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, l, r, total[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:reported], 1)]
    return sorted(found)


@pytest.mark.parametrize("capacity", [1 << 17, 40])
def test_collocations_match_plain_counts_also_with_few_counters(spark, small_dir, odd_docs, capacity):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang").unionByName(odd_docs.select("doc_id", "text", "lang"))
    rows = [(r.text, r.lang) for r in docs.collect()]
    found = sorted(tuple(r) for r in collocations(docs, frequent=12, reported=300, capacity=capacity).collect())
    assert found == by_definition(rows, 12, 300)


def test_a_summary_keeps_every_frequent_key():
    """Made-up keys: more distinct ones than counters, arriving in many small parts."""
    rng = np.random.default_rng(5)
    keys = np.minimum(rng.zipf(1.2, 60_000), 20_000).astype(np.uint64)
    summary = Summary(capacity=1500, frequent=50)
    for part in np.array_split(keys, 200):
        summary.merge(*np.unique(part, return_counts=True))
    kept = set(summary.survivors().tolist())
    assert 0 < summary.lost < 50 and len(summary.keys) < 3000
    assert {k for k, n in Counter(keys.tolist()).items() if n >= 50} <= kept


def test_an_empty_table_has_no_collocations(no_docs):
    assert collocations(no_docs).count() == 0
