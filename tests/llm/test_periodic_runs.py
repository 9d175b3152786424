"""Runs of repeating words against their definition."""

import random

from kohyo.llm.periodic_runs import periodic_run_report, periodic_runs


def runs_by_definition(words):
    """Every stretch with smallest period q, as long as it gets, of at least max(6, 4q) words."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        at = 0
        while at + q < n:
            start = at
            while at + q < n and words[at] == words[at + q]:
                at += 1
            length = at - start + q
            smaller = any(all(words[start + i] == words[start + i + p] for i in range(length - p)) for p in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed_by_definition(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def test_runs_and_collapsed_texts_match_their_definition(spark, odd_docs):
    """Made-up texts over two or three words, so that runs overlap and nest, plus periods that hold a word group twice."""
    rng = random.Random(11)
    texts = [" ".join(rng.choice("ab" if i % 2 else "abc") for _ in range(rng.randint(0, 90))) for i in range(300)]
    block = [rng.choice("xyz") for _ in range(40)]
    texts += [" ".join((block[:k] + block[:k // 2] + ["w"]) * 5 + block) for k in range(1, 40)]
    docs = spark.createDataFrame(list(enumerate(texts, 1000)), "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(found) == docs.count()
    for row in docs.collect():
        words = [w.decode() for w in (row.text or "").encode().split()]
        if len(words) > 1000:
            continue  # one word 3,000 times, below
        runs = runs_by_definition(words)
        assert [tuple(run) for run in found[row.doc_id].runs] == runs
        assert found[row.doc_id].collapsed == collapsed_by_definition(words, runs)


def test_report_names_the_run_with_most_repetitions(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "a b a b a b a b c c c c c c c"), (2, "x " * 6 + "y " * 6), (3, "no run here")], "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:6] for r in periodic_run_report(docs).collect()}
    assert rows == {1: (2, 8, 7, 1, 7000), 2: (2, 0, 6, 1, 6000), 3: (0, None, None, None, None)}
    long = [r for r in periodic_run_report(odd_docs).collect() if r.n_runs]
    assert [tuple(r)[1:6] for r in long] == [(1, 0, 3000, 1, 3000000)]
    assert periodic_run_report(no_docs).count() == 0
