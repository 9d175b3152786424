"""The reshape jobs against a brute-force pandas rebuild of the same rules.

The brute force walks every project row and every matched column in plain
Python; only the header classifier is shared.  It checks the Spark assembly:
deduplication, routing, ID numbering, winner picking, slot grouping, value
cleaning and parsing, ministry resolution and the empty-row filter.
"""

import os
import re
from decimal import Decimal

import pandas as pd
import pytest

from kohyo import jobs
from kohyo.functions.headers import classify_header
from kohyo.functions.text import clean_text, order_repairs

REVIEW_WORDS = ["事業名", "府省", "事業の目的", "予算", "執行"]
SEGMENT_WORDS = ["セグメント", "達成目標", "測定指標"]
EVALUATION_FIELDS = ["inspection", "improvement", "effect", "expert_opinion", "public_review", "verdict",
                     "team_opinion"]
MEASURES = ["initial", "supplementary", "carried_in", "carried_out", "reserve", "total", "executed"]


def read(d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


def blank(v):
    return v is None or v.strip() in ("", "-")


def number(v):
    if v is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", v.replace(",", "").replace("円", ""))
    return Decimal(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def brute(d):
    cells = read(d, "sheet_cells").drop_duplicates(["file", "sheet", "row", "position"])
    man = read(d, "release_manifest").set_index("file_name")["review_year"].to_dict()
    cells["review_year"] = [man.get(f, y) for f, y in zip(cells["file"], cells["review_year"])]
    rep = read(d, "spelling_repairs")
    repairs = order_repairs(zip(rep["position"], rep["wrong"], rep["right"]))
    aliases = read(d, "ministry_aliases").set_index("alias")["ministry"].to_dict()
    order = read(d, "ministries").set_index("ministry")["ministry_order"].to_dict()

    review = []
    for (f, s), g in cells.groupby(["file", "sheet"]):
        heads = set(g["header"])
        lower = s.lower()
        if "レビューシート" in s or "review" in lower:
            kind = "review"
        elif "セグメント" in s or "segment" in lower:
            kind = "segment"
        elif sum(any(w in h for h in heads) for w in REVIEW_WORDS) >= 3:
            kind = "review"
        elif sum(any(w in h for h in heads) for w in SEGMENT_WORDS) >= 2:
            kind = "segment"
        else:
            kind = "unknown"
        if kind == "review":
            review.append((f, s))
    rc = cells[[(f, s) in set(review) for f, s in zip(cells["file"], cells["sheet"])]]

    rows = rc[["review_year", "file", "sheet", "row"]].drop_duplicates().sort_values(
        ["review_year", "file", "sheet", "row"])
    rows["project_id"] = rows.groupby("review_year").cumcount() + 1
    ids_year = {(f, s_): y for y, f, s_ in rows[["review_year", "file", "sheet"]].drop_duplicates()
                .itertuples(index=False)}
    ids = {(f, s, r): (y, p) for y, f, s, r, p in rows.itertuples(index=False)}

    spec = {}
    for (f, s), g in rc.groupby(["file", "sheet"]):
        cat = g.groupby("position")["header"].min()
        reiwa = any("令和" in h for h in cat)
        group = any("支出先上位" in h and "グループ" in h for h in cat)
        best = {}
        for pos, header in cat.items():
            for tbl, fld, pick, block, slot in classify_header(clean_text(header, repairs), reiwa, group):
                k = (tbl, fld, block, slot)
                if k not in best or (pick == "last" and pos > best[k]) or (pick == "first" and pos < best[k]):
                    best[k] = pos
        for (tbl, fld, block, slot), pos in best.items():
            spec[(f, s, pos)] = spec.get((f, s, pos), []) + [(tbl, fld, block, slot)]

    records = {}
    for f, s, r, pos, v in zip(rc["file"], rc["sheet"], rc["row"], rc["position"], rc["value"]):
        for tbl, fld, block, slot in spec.get((f, s, pos), []):
            records.setdefault((f, s, r), {}).setdefault((tbl, block, slot), {})[fld] = clean_text(v, repairs)

    budgets, payees, common_rows, remark_rows, evaluation_rows = [], [], [], [], []
    eval_years = {ids_year[(f, s_)] for (f, s_, _), entries in spec.items()
                  if any(e[0] == "evaluations" for e in entries)}
    for key, (y, pid) in ids.items():
        rec = records.get(key, {})
        common = rec.get(("common", None, None), {})
        name = None if blank(common.get("project_name")) else common.get("project_name")
        raw_m = None if blank(common.get("raw_ministry")) else common.get("raw_ministry")
        ministry = aliases.get(raw_m, raw_m) if raw_m is not None else None
        account = None if blank(common.get("account_type")) else common.get("account_type")
        units = [None if blank(common.get(u)) else common.get(u)
                 for u in ["bureau", "department", "section", "office", "team", "unit"]]
        common_rows.append((y, pid, name, ministry, order.get(ministry), *units))
        rem = rec.get(("remarks", None, None), {})
        r_main = None if blank(rem.get("remarks_main")) else rem.get("remarks_main")
        r_other = None if blank(rem.get("other_findings")) else rem.get("other_findings")
        joined = (f"{r_main}\n\n【その他の指摘事項】\n{r_other}" if r_main and r_other else (r_main or r_other))
        remark_rows.append((y, pid, joined))
        if y in eval_years:
            ev = rec.get(("evaluations", None, None), {})
            evaluation_rows.append((y, pid, *[None if ev.get(f) is None or ev.get(f).strip() == ""
                                               else ev.get(f) for f in EVALUATION_FIELDS]))
        for (tbl, block, slot), vals in rec.items():
            if tbl == "budgets":
                nums = [number(vals.get(m)) for m in MEASURES]
                rate = number(vals.get("execution_rate"))
                if any(x is not None and x != 0 for x in nums + [rate]):
                    budgets.append((y, pid, name, ministry, slot, account,
                                    *[None if x is None else float(x) for x in nums],
                                    None if rate is None else float(rate)))
            if tbl == "payees":
                p = vals.get("payee")
                if blank(p) or p.strip() == "N/A":
                    continue
                amount = number(vals.get("amount"))
                payees.append((y, pid, block, slot, p, None if amount is None else float(amount)))
    return (sorted(budgets, key=repr), sorted(payees, key=repr), sorted(common_rows, key=repr),
            sorted(remark_rows, key=repr), sorted(evaluation_rows, key=repr))


def as_tuples(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(float(x) if isinstance(x, Decimal) else x for x in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_budgets_and_payees_match_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    want_budgets, want_payees, _, _, _ = brute(d)
    got_budgets = as_tuples(jobs.budgets(spark, d),
                            ["review_year", "project_id", "project_name", "ministry", "budget_year",
                             "account_type", *MEASURES, "execution_rate"])
    got_payees = as_tuples(jobs.payees(spark, d),
                           ["review_year", "project_id", "block", "slot", "payee", "amount"])
    assert got_budgets == want_budgets
    assert got_payees == want_payees


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_common_remarks_and_evaluations_match_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    _, _, want_common, want_remarks, want_evaluations = brute(d)
    got_common = as_tuples(jobs.common_columns(spark, d),
                           ["review_year", "project_id", "project_name", "ministry", "ministry_order",
                            "bureau", "department", "section", "office", "team", "unit"])
    assert got_common == want_common
    assert as_tuples(jobs.remarks(spark, d), ["review_year", "project_id", "remarks"]) == want_remarks
    assert as_tuples(jobs.evaluations(spark, d), ["review_year", "project_id", *EVALUATION_FIELDS]) == \
        want_evaluations
