"""Continuity analyses against pandas over the same built budgets."""

import re

import pytest

from kohyo import jobs
from kohyo.operators import analysis as A


def key_frame(budgets):
    pdf = budgets.toPandas()
    pdf["name_key"] = [None if n is None else re.sub(r"\s+", " ", n).strip() for n in pdf["project_name"]]
    return pdf[pdf["ministry"].notna() & pdf["name_key"].notna()]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_continuity_and_jumps(spark, request, which):
    d = request.getfixturevalue(which)
    budgets = jobs.budgets(spark, d).persist()
    kb = key_frame(budgets)

    years = sorted(kb["review_year"].unique())
    keys = {y: set(zip(*[kb[kb.review_year == y][c] for c in ["ministry", "name_key"]])) for y in years}
    want = {}
    for a, b in zip(years, years[1:]):
        both = keys[a] & keys[b]
        want[(int(a), int(b))] = (len(both), len(keys[b] - keys[a]), len(keys[a] - keys[b]),
                                  round(100.0 * len(both) / len(keys[a]), 6))
    got = {(r.prev_year, r.review_year): (r.continued, r.new_keys, r.ended, round(r.continued_pct, 6))
           for r in A.project_continuity(budgets).collect()}
    assert got == want

    all_years = set(budgets.toPandas()["review_year"])
    every = {k for k, g in kb.groupby(["ministry", "name_key"]) if set(g["review_year"]) == all_years}
    assert {(r.ministry, r.name_key) for r in A.present_every_year(budgets).collect()} == every

    jumps = set()
    for k, g in kb.groupby(["ministry", "name_key"]):
        g = g.sort_values(["budget_year", "review_year", "project_id"])
        vals = list(g["initial"])
        for i in range(1, len(vals)):
            a, b = vals[i - 1], vals[i]
            if a is not None and b is not None and a > 0 and b > 0:
                ratio = float(b) / float(a)
                sev = "HIGH" if ratio > 1000 or ratio < 0.001 else "MEDIUM" if ratio > 10 or ratio < 0.1 else None
                if sev:
                    jumps.add((k[0], k[1], i + 1, sev))
    got_jumps = {(r.ministry, r.name_key, r.seq, r.severity)
                 for r in A.budget_jumps(A.budget_history(budgets)).collect()}
    assert got_jumps == jumps
    budgets.unpersist()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ministry_budget_against_pandas(spark, request, which):
    d = request.getfixturevalue(which)
    year = 2023
    p = jobs.projects(spark, d).toPandas()[["review_year", "project_id"]]
    o = jobs.organizations(spark, d).toPandas()[["review_year", "project_id", "ministry", "ministry_order"]]
    b = jobs.budgets(spark, d).toPandas()[["review_year", "project_id", "budget_year", "initial"]]
    j = p.merge(o, on=["review_year", "project_id"]).merge(b, on=["review_year", "project_id"])
    j = j[(j.review_year == year) & (j.budget_year == year) & j.ministry.notna()]
    want = []
    for m, g in j.groupby("ministry"):
        vals = [v for v in g["initial"] if v is not None]
        order = g["ministry_order"].dropna()
        want.append((m, None if order.empty else int(order.min()), g["project_id"].nunique(),
                     float(sum(vals)) if vals else None))
    want.sort(key=lambda r: (r[3] is None, -(r[3] or 0), r[0]))
    got = [(r.ministry, r.ministry_order, r.projects, None if r.initial is None else float(r.initial))
           for r in jobs.ministry_budget(spark, d, year).collect()]
    assert got == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_top_payees_per_project_against_pandas(spark, request, which):
    d = request.getfixturevalue(which)
    payees = jobs.payees(spark, d).toPandas()
    want = []
    for (y, pid), g in payees.groupby(["review_year", "project_id"]):
        ordered = sorted(g.itertuples(index=False),
                         key=lambda r: (r.amount is None, -(float(r.amount) if r.amount is not None else 0),
                                        r.block, r.slot))
        want += [(int(y), int(pid), i, r.block, int(r.slot)) for i, r in enumerate(ordered[:10], 1)]
    got = sorted((r.review_year, r.project_id, r["rank"], r.block, r.slot)
                 for r in jobs.top_payees_per_project(spark, d).collect())
    assert got == sorted(want)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_largest_projects_against_pandas(spark, request, which):
    d = request.getfixturevalue(which)
    b = jobs.budgets(spark, d).toPandas()
    cur = b[(b.budget_year == b.review_year) & b.initial.notna()]
    want = []
    for y, g in cur.groupby("review_year"):
        ordered = sorted(g.itertuples(index=False), key=lambda r: (-float(r.initial), r.project_id))
        want += [(int(y), i, int(r.project_id)) for i, r in enumerate(ordered[:20], 1)]
    got = sorted((r.review_year, r["rank"], r.project_id) for r in jobs.largest_projects(spark, d).collect())
    assert got == sorted(want)


def test_top_payees_against_pandas(spark, odd_dir):
    p = jobs.payees(spark, odd_dir).toPandas()
    totals = []
    for name, g in p.groupby("payee"):
        vals = [v for v in g["amount"] if v is not None]
        totals.append((name, float(sum(vals)) if vals else None, len(g)))
    totals.sort(key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
    want = [(i, n, t, r) for i, (n, t, r) in enumerate(totals[:20], 1)]
    got = [(r["rank"], r.payee, None if r.total is None else float(r.total), r.rows)
           for r in jobs.top_payees(spark, odd_dir).orderBy("rank").collect()]
    assert got == want
