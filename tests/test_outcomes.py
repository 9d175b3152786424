"""Overlapping purposes, payee concentration and review outcomes against plain Python over the same rows."""

import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from kohyo import jobs
from kohyo.operators import releases as R
from kohyo.operators.analysis import baseline_change, keyed_budgets
from kohyo.operators.overlaps import overlapping_projects, similar_texts
from kohyo.session import stored


def rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def test_overlaps_against_all_pairs(spark):
    # Made-up purposes over few characters, some of them copied, blank or outside the basic plane.
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab地域　👍") for _ in range(rng.randint(0, 12))) for _ in range(70)] + [None]
    rows = [(2020 + i % 2, i, rng.choice(["A", "B", "C", None]), rng.choice(texts)) for i in range(300)]
    pieces = lambda text: {text[k:k + 3] for k in range(len(text) - 2)}
    known = [(year, i, m, found) for year, i, m, text in rows if m and (found := pieces(re.sub(r"\s", "", text or "")))]
    expected = {}
    for year, i, ministry, own in known:
        alike = [(-len(own & p) / len(own | p), j, m) for y, j, m, p in known if y == year and m != ministry and 2 * len(own & p) >= len(own | p)]
        if alike:
            part, j, m = min(alike)
            expected[year, i] = (ministry, len(alike), len({m for *_, m in alike}), j, m, round(-part, 6))
    found = overlapping_projects(spark.createDataFrame(rows, "review_year int, project_id long, ministry string, purpose string")).collect()
    assert {tuple(r)[:2]: rounded(r)[2:] for r in found} == expected != {}


def test_texts_in_several_blocks_meet(spark):
    # Made-up texts; each is like its neighbours, and all have a frequent beginning in common.
    bare = ["事業の目的は" + "".join(chr(0x4E00 + i + k) for k in range(20)) for i in range(60)]
    rows = [(2020, str(i), "A" if i % 3 == 0 else None, text) for i, text in enumerate(bare)]
    texts = spark.createDataFrame(rows, "review_year int, text string, sole string, bare string")
    pieces = [{text[k:k + 3] for k in range(len(text) - 2)} for text in bare]
    expected = {(str(a), str(b)) for a in range(60) for b in range(60) if a != b and not a % 3 == b % 3 == 0
                and 2 * len(pieces[a] & pieces[b]) >= len(pieces[a] | pieces[b])}
    found = [(r["text"], r["other"]) for r in similar_texts(texts, block=7).collect()]
    assert len(found) == len(set(found)) and set(found) == expected != set()


def test_concentration_counts_the_fewest_payees(spark):
    # Made-up payments; many payees have equal totals.
    rng = random.Random(5)
    rows = [(2020, str(i), rng.choice("abcdefghijklm"), None, Decimal(rng.choice([0, 1, 1, 2, 5])), rng.choice(["A", "B"])) for i in range(60)]
    rows += [(2021, "1", "a", "1" * 13, Decimal(8), "A"), (2021, "1", "b", None, Decimal(2), "A"), (2021, "2", "b", None, None, "B")]
    payments = spark.createDataFrame(rows, "review_year int, project string, name string, number string, amount decimal(28,6), ministry string")
    totals = defaultdict(lambda: defaultdict(Decimal))
    for year, _, name, _, amount, ministry in rows:
        if amount:
            totals[year, ministry]["1" * 13 if name == "a" else name] += amount
    expected = {}
    for key, paid in totals.items():
        amount, ranked = sum(paid.values()), sorted(paid.items(), key=lambda p: (-p[1], p[0]))
        needed = next(n for n in range(1, len(ranked) + 1) if 5 * sum(t for _, t in ranked[:n]) >= 4 * amount)
        expected[key] = (len(paid), amount, ranked[0][0], round(float(100 * ranked[0][1] / amount), 6), needed,
                         round(float(sum((100 * t / amount) ** 2 for t in paid.values())), 6))
    assert {tuple(r)[:2]: rounded(r)[2:] for r in R.payee_concentration(payments, payments).collect()} == expected


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_outcomes_of_verdicts(spark, request, folder):
    study = jobs.Study(spark, request.getfixturevalue(folder), tables=["budgets", "evaluations"])
    releases = stored(jobs._budgets_of_all_releases(study), "releases")
    seen, judged = defaultdict(set), defaultdict(set)
    for r in releases.select("review_year", *R.PROJECT).distinct().collect():
        seen[r.review_year].add((r.ministry, r.name_key))
    for r in keyed_budgets(study.table("evaluations").join(study.build.common, ["review_year", "project_id"])).collect():
        if r.verdict not in (None, "-") and r.review_year < max(seen):
            judged[r.review_year, r.verdict].add((r.ministry, r.name_key))
    initial = {(r.ministry, r.name_key, r.budget_year): r.initial for r in R.budget_time_series(releases).collect() if r.initial is not None}
    expected = {}
    for (year, verdict), keys in judged.items():
        following = min(y for y in seen if y > year)
        stayed = keys & seen[following]
        pairs = [(initial[*k, year], initial[*k, year + 1]) for k in stayed if (*k, year) in initial and (*k, year + 1) in initial]
        before, after = (sum(side) for side in zip(*pairs)) if pairs else (None, None)
        expected[year, verdict] = (following, len(keys), len(stayed), round(100 * len(stayed) / len(keys), 6), len(pairs), sum(b < a for a, b in pairs),
                                   sum(b > a for a, b in pairs), before, after, round(float(100 * (after - before) / before), 6) if before and before > 0 else None)
    found = R.review_outcomes(study.table("evaluations"), study.build.common, releases)
    assert {(r.review_year, r.verdict): rounded(r[c] for c in found.columns if c not in ("review_year", "verdict")) for r in found.collect()} == expected != {}


def test_only_years_after_the_base_count_as_change(spark):
    rows = [("x", 2018, Decimal(900)), ("x", 2019, Decimal(100)), ("x", 2020, Decimal(150))]
    current = spark.createDataFrame(rows, "project_name string, review_year int, initial decimal(28,6)")
    row = baseline_change(current, 2019, [2018, 2019, 2020]).first()
    assert (row.last_change, row.max_change, row.min_change, row.peak_year) == (50, 50, 50, 2018)
