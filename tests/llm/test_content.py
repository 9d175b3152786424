"""Languages, toxicity, licenses, personal data and benchmark leaks."""

import os
import re
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from kohyo.llm.decontamination import leaked_items
from kohyo.llm.language_id import fit_languages, held_out_languages, identify_languages
from kohyo.llm.license_scan import LICENSES, PHRASES, SENTENCES, detect, rules, scan_licenses, unsuppressed
from kohyo.llm.sanitisation import identifiers, personal_data, personal_data_report, sanitised
from kohyo.llm.toxicity import BINS, best_thresholds, held_out_toxicity


def table(spark, root, name):
    return spark.read.parquet(os.path.join(root, "sf0.1", f"{name}.parquet"))


def test_held_out_languages(spark, data_root, odd_docs, no_docs):
    docs = table(spark, data_root, "documents").where("doc_id < 3000")
    found = held_out_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    assert {r.lang_pred for r in held_out_languages(odd_docs).collect()} == {"und"}  # nothing to learn from
    assert held_out_languages(no_docs).count() == 0


def test_copies_do_not_change_what_a_language_learns(spark, data_root):
    docs = table(spark, data_root, "documents").where("doc_id < 1000").select("doc_id", "text", "lang").cache()
    one = docs.where("lang = 'en'").orderBy("doc_id").limit(1)
    copies = one.crossJoin(spark.range(1000, 1500)).select("id", "text", "lang")
    assert (fit_languages(docs.union(copies)).rates == fit_languages(docs).rates).all()


def test_whole_texts_are_learned_from(spark):
    # Made-up words: all texts begin alike, and only their later parts tell the language or the toxic ones.
    rng = np.random.default_rng(3)
    opening = " ".join(rng.choice(["alda", "beno", "cira", "dovu"], 1800))
    body = lambda words: " ".join(rng.choice(words, 900))
    xa, ya = ["".join(rng.choice(list("rstmnaei"), 6)) for _ in range(40)], ["".join(rng.choice(list("kwzpgouy"), 6)) for _ in range(40)]
    docs = spark.createDataFrame([(i, opening + " " + body([xa, ya][i % 2]), ["xa", "ya"][i % 2]) for i in range(60)], "doc_id long, text string, lang string")
    new = spark.createDataFrame([(i, body([xa, ya][i % 2])) for i in range(20)], "doc_id long, text string")
    assert {(r.doc_id % 2, r.lang_pred) for r in identify_languages(new, fit_languages(docs)).collect()} == {(0, "xa"), (1, "ya")}

    rows = [(i, opening + " " + " ".join(rng.choice(xa, 5)) + " vrokk" * (i % 4 == 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = held_out_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("held_out").collect()
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in found]) > 0.95


def test_unlabelled_documents_stay(spark, odd_docs):
    docs = odd_docs.where("doc_id in (0, 1, 2, 3, 6, 11)")  # empty, null, blank, two with letters, digits and marks
    assert {r.doc_id for r in known_language(spark, docs, "").collect()} == {3, 6}


def test_held_out_toxicity(spark, data_root, odd_docs, no_docs):
    docs, labels = (table(spark, data_root, name) for name in ("documents", "labels"))
    rows = held_out_toxicity(docs, labels).where("held_out").join(labels, "doc_id").collect()
    hits = Counter((r.toxic, r.predicted) for r in rows)
    assert hits[1, 1] > 0.8 * (hits[1, 1] + hits[1, 0]) and hits[1, 1] > 0.8 * (hits[1, 1] + hits[0, 1])
    scores = [r.score for r in held_out_toxicity(odd_docs, labels.limit(0)).collect()]
    assert scores == [0.0] * odd_docs.count()
    assert held_out_toxicity(no_docs, labels).count() == 0


def test_license_phrases_and_rules(spark, odd_docs, no_docs):
    # Made-up notices; the second line names a phrase across punctuation and line breaks.
    texts = ["Released under the GNU General\nPublic License, version 3.", "cc-by, CC BY and occ by; MIT_License mit licenses",
             "SPDX-License-Identifier: Apache-2.0", None]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in scan_licenses(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text[row.doc_id]))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((i for i, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
    assert [d[2] for d in detect(b"released under the gnu general public license, version 3.")] == ["gpl-3.0"]
    assert scan_licenses(no_docs).count() == 0


def test_thresholds_keep_the_proportion_of_classes():
    counts = np.zeros((1, 2, BINS))
    counts[0, 0, [100, 500]] = 7000, 1000  # clean texts: some look half toxic
    counts[0, 1, [500, 900]] = 300, 700
    natural = best_thresholds(counts, np.array([0, 0]))
    assert natural[0] > 0.5  # fewer false alarms than a balanced sample would choose
    assert best_thresholds(counts / [[[8], [1]]], np.array([0, 0]))[0] < 0.5
    assert best_thresholds(counts / 2, np.array([4000, 500])) == natural
    assert best_thresholds(counts / [[[1], [2]]], np.array([0, 500])) == natural  # most of the toxic texts went into fitting


def shortest(pattern):
    """A text that a license name matches, with each optional part left out and the first of alternatives taken."""
    while pattern != (less := re.sub(r"\(\?:([^()|]*)(?:\|[^()]*)?\)(\??)", lambda m: "" if m[2] else m[1], pattern)):
        pattern = less
    return re.sub(r"[a-z ]\?|<([^>]*)>", lambda m: f" {m[1]}" if m[1] else "", re.sub(r"\[(.)[^]]*\]", r"\1", pattern))


def test_each_license_rule_finds_its_own_match():
    names = [(label, name) for label, _, *names in (line.split(" ; ") for line in LICENSES.strip().splitlines()) for name in names]
    names += [line.split(" ; ")[1:] for line in SENTENCES.strip().splitlines()]
    texts = [(label, shortest(name)) for label, name in names]
    missed = [(label, text) for label, text in texts if label not in {d[2] for d in detect(text.encode())}]
    assert missed == [] and len(rules()) > 200


def test_short_license_notices():
    # Made-up notices.
    notices = {"Licensed under CC BY-NC 4.0.": "cc-by-nc", "SPDX-License-Identifier: MIT": "mit", "GPLv3": "gpl-3.0", "GPL-2.0+": "gpl-2.0",
               "BSD license": "bsd", "Simplified BSD license": "bsd-2-clause", "GNU LGPL v2.1": "lgpl-2.1",
               "licensed under the GNU General Public License, version 3": "gpl-3.0", "Apache License, Version 2.0.": "apache-2.0"}
    assert {notice: [d[2] for d in detect(notice.lower().encode())] for notice in notices} == {n: [label] for n, label in notices.items()}
    assert [d[2] for d in detect(b"spdx-license-identifier: (mit or apache-2.0)")] == ["mit", "apache-2.0"]


def test_suppression_against_all_pairs():
    rng = np.random.default_rng(1)
    for _ in range(300):
        found = [(int(a), int(a + n), "x", int(p)) for a, n, p in zip(rng.integers(0, 40, 30), rng.integers(1, 20, 30), rng.integers(1, 4, 30))]
        kept = []
        for start, end, label, priority in sorted(found, key=lambda d: (-d[3], d[0] - d[1], d[0])):
            if not any(a <= start and end <= b for a, b, *_ in kept):
                kept.append((start, end, label, priority))
        assert unsuppressed(found) == sorted(kept)
    begun = time.monotonic()
    assert len(detect(b"gplv3, see above. " * 100_000)) == 100_000  # a made-up list of notices
    assert time.monotonic() - begun < 60


def test_identifier_positions(spark, odd_docs, no_docs):
    # Made-up addresses and numbers.
    text = "é 👍 x@y.zz, a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1 +1 (222) 333-4444, 4111 1111 1111 1111"
    row = identifiers(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s.kind, s.value) for s in row.spans] == [
        ("email", "x@y.zz"), ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
        ("phone", "+1 (222) 333-4444"), ("card", "4111 1111 1111 1111")]
    assert all(text[s.start:s.end] == s.value for s in row.spans)
    assert personal_data_report(odd_docs).where("n_email + n_ip + n_card + n_phone > 0").isEmpty()
    assert personal_data_report(no_docs).count() == 0


def test_terms_that_reveal_an_identifier_are_masked_everywhere(spark):
    # A made-up person whose name stands near one address in several different texts.
    rows = [(i, f"note {w} about Marlowe {w} m.low@x.org and {w} so on") for i, w in enumerate(["ink", "tea", "oak", "fog", "sun"])]
    rows += [(100 + i, f"note number {i} about this and that so on") for i in range(200)] + [(500, "Ask Marlowe. Now.")]
    clean = {r.doc_id: r.text for r in sanitised(personal_data(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert clean[500] in ("Ask . Now.", "Ask [term]. Now.")
    assert "[email]" in clean[0] and clean[101] == "note number 1 about this and that so on"


def test_leaks_against_all_windows(spark, data_root, odd_docs, no_docs):
    docs, items = table(spark, data_root, "documents").where("doc_id < 1500"), table(spark, data_root, "benchmark")
    benchmark = {r.item_id: r.text.lower().split() for r in items.collect()}
    grams = lambda words: Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    own = {i: grams(words) for i, words in benchmark.items()}
    expected = set()
    for row in docs.collect():
        words = row.text.lower().split()
        known = set(grams(words))
        for i, shingles in own.items():
            if known & set(shingles):
                size = len(benchmark[i])
                for at in range(max(1, len(words) - size + 1)):
                    window = grams(words[at:at + size])
                    shared = (window & shingles).total()
                    if shared >= 0.8 * (window.total() + shingles.total() - shared):
                        expected.add((row.doc_id, i))
    assert {(r.doc_id, r.item_id) for r in leaked_items(docs, items).collect()} == expected != set()
    assert leaked_items(odd_docs, items).isEmpty() and leaked_items(no_docs, items).isEmpty()
    assert leaked_items(docs, items.limit(0)).isEmpty()


def test_items_below_a_shingle_are_found_word_for_word(spark):
    # Made-up items and texts.
    docs = spark.createDataFrame([(1, "So the Red fox\nran; the red fox ran"), (2, "red  foxes"), (3, None), (4, "fox")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red fox"), (8, "FOX"), (9, ""), (10, None), (11, "so the red fox ran; the")], "item_id long, text string")
    assert sorted(map(tuple, leaked_items(docs, items).collect())) == [(1, 7, 1.0, 2, 2), (1, 8, 1.0, 3, 1), (1, 11, 1.0, 0, 6), (4, 8, 1.0, 0, 1)]


def test_revealing_terms_count_different_texts(spark):
    # A made-up person named far from one address, which stands in a fixed signature line; every text has copies.
    line = " " + "and so on " * 12 + "-- \nWrite to our office at any time: m.low@x.org or visit us in the old town by the river, daily"
    texts = [f"Marlowe {w}{line}" for w in ["ink", "tea", "oak", "fog"]] + [f"note number {i} about this" for i in range(300)]
    rows = [(i, text) for i, text in enumerate(text for text in texts for _ in range(13 if "Marlowe" in text else 1))]
    found = personal_data(spark.createDataFrame(rows + [(9000, "Ask Marlowe.")], "doc_id long, text string"))
    assert [s.value for s in found.where("doc_id = 9000").first().spans] == ["Marlowe"]
