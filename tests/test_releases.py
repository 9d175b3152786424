"""Analyses over all releases against plain Python over the same rows."""

import random
import re
import time
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from kohyo import jobs
from kohyo.operators import releases as R
from kohyo.session import stored


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def study(spark, request):
    return jobs.Study(spark, request.getfixturevalue(request.param), tables=["budgets", "payees"])


@pytest.fixture(scope="module")
def releases(study):
    return stored(jobs._budgets_of_all_releases(study), "releases")


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def best_partner(old, candidates):
    """The most similar name above 0.5, ties by lowest code point."""
    bare = lambda name: re.sub(r"\s", "", re.sub(r"\([^)]*\)", "", name))
    scored = [(edit_distance(bare(old), bare(new)) / max(len(bare(old)), len(bare(new))), new) for new in candidates if bare(old) and bare(new)]
    part, new = min(scored, default=(1, None))
    return (new, round(1 - part, 9)) if part < 0.5 else (None, None)


def keys_by_year(releases):
    keys = defaultdict(set)
    for r in releases.select("review_year", "ministry", "name_key").distinct().collect():
        keys[r.review_year].add((r.ministry, r.name_key))
    return keys


def test_renamed_projects_find_the_most_similar_name(releases):
    keys = keys_by_year(releases)
    expected = {}
    for before, after in zip(sorted(keys), sorted(keys)[1:]):
        for ministry, name in keys[before] - keys[after]:
            new = {n for m, n in keys[after] - keys[before] if m == ministry}
            expected[before, after, ministry, name] = best_partner(name, new)
    found = {tuple(r)[:4]: (r.new_name, r.similarity and round(r.similarity, 9)) for r in R.renamed_projects(releases).collect()}
    assert found == expected


def test_similar_names_of_every_length(spark):
    """Made-up names over few characters, so that most pairs are close to the limit."""
    rng = random.Random(8)
    name = lambda: "".join(rng.choice("あいうabc( )") for _ in range(rng.randint(1, 14)))
    old, new = [sorted({name() for _ in range(150)}) for _ in range(2)]
    frame = lambda names: spark.createDataFrame([(1, n) for n in names], "k int, name string")
    found = {r.left_name: (r.right_name, round(r.similarity, 9)) for r in R.most_similar(frame(old), frame(new), ["k"]).collect()}
    assert found == {n: best for n in old if (best := best_partner(n, new))[0]}


def test_successors_follow_each_step(releases):
    renamed = R.renamed_projects(releases)
    new_name = {(r.prev_year, r.ministry, r.old_name): r.new_name for r in renamed.collect()}
    keys = keys_by_year(releases)
    years, expected = sorted(keys), {}
    for i, year in reversed(list(enumerate(years))):
        for ministry, name in keys[year]:
            following = years[i + 1] if i + 1 < len(years) else None
            goes_to = name if (ministry, name) in keys.get(following, ()) else new_name.get((year, ministry, name))
            if following is None or goes_to is None:
                expected[year, ministry, name] = (year, name, 0)
            else:
                last_year, last_name, renames = expected[following, ministry, goes_to]
                expected[year, ministry, name] = (last_year, last_name, renames + (goes_to != name))
    rows = R.project_successors(releases, renamed).collect()
    assert {(r.review_year, r.ministry, r.name_key): (r.last_year, r.last_name, r.renames) for r in rows} == expected
    assert all(r.current == (r.last_year == years[-1]) for r in rows)


def test_time_series_takes_each_year_from_its_latest_review(releases):
    told = defaultdict(lambda: defaultdict(list))
    for r in releases.collect():
        if r.budget_year is not None and any(r[m] for m in [*R.MEASURES, "execution_rate"]):
            told[r.ministry, r.name_key, r.budget_year][r.review_year].append(r)
    total = lambda rows, m: sum((r[m] for r in rows if r[m] is not None), Decimal(0)) if any(r[m] is not None for r in rows) else None
    expected = {key: (max(by), *[total(by[max(by)], m) for m in ("initial", "total", "executed")], len(by), total(by[min(by)], "initial"))
                for key, by in told.items()}
    series = R.budget_time_series(releases)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in series.collect()} == expected
    # Taking the older reviews away changes nothing that the later ones say.
    late = {tuple(r)[:7] for r in R.budget_time_series(releases.where("review_year >= 2022")).collect()}
    assert late == {tuple(r)[:7] for r in series.where("source_year >= 2022").collect()}


def test_payee_register_adds_up_to_the_payments(study):
    payments = stored(jobs._payments_of_all_releases(study), "payments")
    rows = payments.collect()
    numbers = defaultdict(set)
    for r in rows:
        numbers[r.name].add(r.number)
    known = {name: next(iter(found - {None})) for name, found in numbers.items() if len(found - {None}) == 1}
    identity = lambda r: r.number or known.get(r.name) or r.name
    usual, years = defaultdict(Counter), defaultdict(list)
    for r in rows:
        usual[identity(r)][r.name] += 1
        years[identity(r), r.review_year].append(r)
    expected = {}
    for (payee, year), paid in years.items():
        name = min(usual[payee], key=lambda n: (-usual[payee][n], n))
        amounts = [r.amount for r in paid if r.amount is not None]
        expected[payee, year] = (name, len({r.name for r in paid}), len(paid), len({r.project for r in paid}), sum(amounts) if amounts else None)
    register = R.payee_register(payments).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in register} == expected
    assert sum(r.payments for r in register) == len(rows)


def test_single_bids_per_ministry(study):
    contracts = stored(R.payment_ministries(jobs._payments_of_all_releases(study), study.build.common,
                                            study.batch.ministry_aliases, study.batch.ministries), "contracts")
    groups = defaultdict(list)
    for r in contracts.where("bidders >= 1").collect():
        groups[r.review_year, r.ministry].append(r)
    mean = lambda rows: round(sum(rows) / len(rows), 6) if rows else None
    add = lambda rows: sum(a) if (a := [r.amount for r in rows if r.amount is not None]) else None
    expected = {}
    for key, rows in groups.items():
        single = [r for r in rows if r.bidders == 1]
        rate = lambda chosen: mean([r.award_rate for r in chosen if r.award_rate is not None])
        expected[key] = (len(rows), len(single), round(100 * len(single) / len(rows), 6), add(rows), add(single), rate(single),
                         rate([r for r in rows if r.bidders != 1]))
    rounded = lambda v: round(v, 6) if isinstance(v, float) else v
    assert {tuple(r)[:2]: tuple(map(rounded, r))[2:] for r in R.single_bid_report(contracts).collect()} == expected
