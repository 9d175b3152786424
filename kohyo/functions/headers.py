"""Header rules: which sheet column feeds which field of which output table.

A sheet's meaning lives in its header text, whose wording drifts between
years.  Each rule below is a predicate on the cleaned header ``h`` (plus two
sheet-level flags) and says how the winning column is chosen when several
columns of one sheet match:

* ``first`` - the lowest position wins;
* ``last`` - the highest position wins;
* ``each`` - every matching column is kept.

Repeating groups (budget years, payee slots, expense lines, contracts, related
projects, budget lines) carry a ``block`` and ``slot`` parsed from the header.

The rules run once per sheet *column* (the column catalog), never per cell, as a
small Python function inside ``mapInPandas``; the cells are then joined to the
resulting spec with built-in expressions only.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle

from kohyo.functions.text import text_cleaner

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Seven review-comment headers of the evaluation table, as they read after cleaning.
EVALUATION_HEADERS = {
    "inspection": "事業所管部局による点検・改善-点検結果",
    "improvement": "事業所管部局による点検・改善-改善の方向性",
    "effect": "事業所管部局による点検・改善-目標年度における効果測定に関する評価",
    "expert_opinion": "外部有識者の所見--",
    "public_review": "過去に受けた指摘事項と対応状況-公開プロセス・秋の年次公開検証(秋のレビュー)における取りまとめ",
    "verdict": "行政事業レビュー推進チームの所見に至る過程及び所見-判定",
    "team_opinion": "行政事業レビュー推進チームの所見に至る過程及び所見-初見",
}

# Exact headers of the six organisation units of the shared columns.
UNIT_HEADERS = {
    "bureau": "局・庁", "department": "部", "section": "課",
    "office": "室", "team": "班", "unit": "係",
}

# Payee fields of both payee layouts: field name -> header word.
PAYEE_FIELDS = {
    "payee": "支出先", "corporate_number": "法人番号", "work": "業務概要", "amount": "支出額",
    "contract_method": "契約方式", "bidders": "入札者数", "award_rate": "落札率",
    "single_bid_reason": "一者応札理由",
}

# Multi-year contract fields: field name -> header word.
CONTRACT_FIELDS = {
    "block": "ブロック名", "contractor": "契約先", "corporate_number": "法人番号",
    "work": "業務概要", "amount": "契約額", "contract_method": "契約方式",
    "bidders": "入札者数", "award_rate": "落札率", "single_bid_reason": "一者応札理由",
}

_BUDGET = re.compile(r"^予算-([0-9]{1,4})年度-(.+)$")
_ITEMS = re.compile(r"-([^-]+)-([0-9]+)$")
_GROUP_PAYEE = re.compile(r"-グループ-([^-]+)-([0-9]+)$")
_BLOCK_PAYEE = re.compile(r"-([A-Z])\.支払先-([0-9]+)-([^-]+?)(?:-[0-9]+)?$")
_EXPENSE = re.compile(r"^費目・使途-([A-D])\.支払先-([^-]+)-([0-9]+)$")
_CONTRACT = re.compile(r"^国庫債務負担行為等による契約先上位10者リスト-([0-9]+)-(.+)$")
_RELATED = re.compile(r"^関連する過去のレビューシートの事業番号-([0-9]{4})年度-([0-9]+)$")

SPEC_SCHEMA = ("review_year int, file string, sheet string, position int, h string, "
               "tbl string, field string, pick string, block string, slot int")

Match = tuple[str, str, str, str | None, int | None]


def budget_year(label: str, sheet_has_reiwa: bool) -> int:
    """'YYYY' is the year itself; a bare era number N is Reiwa (2018+N) or Heisei (1988+N)."""
    n = int(label)
    if len(label) == 4:
        return n
    return n + 2018 if (n < 20 and sheet_has_reiwa) else n + 1988


def _budget_measure(m: str) -> str | None:
    if "当初予算" in m and "補正" not in m:
        return "initial"
    if "補正予算" in m:
        return "supplementary"
    if "前年度" in m and "繰越" in m:
        return "carried_in"
    if "翌年度" in m and "繰越" in m:
        return "carried_out"
    if "予備費" in m:
        return "reserve"
    if m == "計":
        return "total"
    if "執行額" in m:
        return "executed"
    if "執行率" in m:
        return "execution_rate"
    return None


def classify_header(h: str | None, sheet_has_reiwa: bool = False,
                    sheet_group_payees: bool = False) -> list[Match]:
    """Every (table, field, pick, block, slot) a cleaned header feeds."""
    if not h:
        return []
    out: list[Match] = []

    def add(tbl, fld, pick, block=None, slot=None):
        out.append((tbl, fld, pick, block, slot))

    # Shared columns and organisation (first wins).
    if "事業名" in h:
        add("common", "project_name", "first")
    if "府省" in h and "建制順" not in h:
        add("common", "raw_ministry", "first")
    if "会計区分" in h:
        add("common", "account_type", "first")
    for fld, text in UNIT_HEADERS.items():
        if h == text:
            add("common", fld, "first")
    if "担当部局庁" in h:
        add("organizations", "other_bureau", "first")
    if "担当課室" in h:
        add("organizations", "other_section", "first")
    if "作成責任者" in h:
        add("organizations", "author", "first")

    # Project overview (last wins).
    if "事業の目的" in h or h == "目的":
        add("projects", "purpose", "last")
    if "現状" in h and "課題" in h:
        add("projects", "issues", "last")
    if "事業の概要" in h or h == "事業概要":
        add("projects", "summary", "last")
    if "事業概要URL" in h:
        add("projects", "summary_url", "last")
    if "事業区分" in h:
        add("projects", "category", "last")
    if "主要経費" in h:
        add("projects", "major_expense", "last")
    if h == "実施方法":
        add("projects", "method", "last")
    if "補助率" in h:
        add("projects", "subsidy_text", "last")
    for i in range(1, 6):
        if h == f"事業番号-{i}":
            add("projects", f"legacy_{i}", "last")
    if "開始年度" in h and "不明" not in h:
        add("projects", "start_year", "last")
    if "不明" in h and "開始" in h:
        add("projects", "start_unknown", "last")
    if "終了" in h and "年度" in h and "予定" in h and "終了予定なし" not in h:
        add("projects", "end_year", "last")
    if "終了予定なし" in h or "継続" in h:
        add("projects", "no_end", "last")

    # Policies and laws (last wins); subsidy text (first wins).
    if h == "政策":
        add("policies_laws", "policy", "last")
    if h == "施策":
        add("policies_laws", "measure", "last")
    if "政策体系" in h and "URL" in h:
        add("policies_laws", "policy_url", "last")
    if "根拠法令" in h:
        add("policies_laws", "law", "last")
    if "関係する計画" in h or "通知" in h:
        add("policies_laws", "plan", "last")
    if "補助率等" in h or h == "補助率":
        add("subsidy_terms", "subsidy_text", "first")

    m = _RELATED.match(h)
    if m:
        add("related_projects", "related_id", "each", f"{m.group(1)}年度過去事業", int(m.group(2)))

    m = _BUDGET.match(h)
    if m:
        measure = _budget_measure(m.group(2))
        if measure:
            add("budgets", measure, "last", None, budget_year(m.group(1), sheet_has_reiwa))

    if "予算内訳" in h:
        m = _ITEMS.search(h)
        if m:
            fld, slot = m.group(1), int(m.group(2))
            if fld == "(項)":
                add("budget_items", "heading", "each", None, slot)
            if fld == "(目)" or "歳出予算目" in fld:
                add("budget_items", "item", "each", None, slot)
            if "当初予算" in fld:
                add("budget_items", "initial", "each", None, slot)
            if "要求" in fld:
                add("budget_items", "requested", "each", None, slot)

    for fld, text in EVALUATION_HEADERS.items():
        if h == text:
            add("evaluations", fld, "first")

    if sheet_group_payees:
        m = _GROUP_PAYEE.search(h)
        if m:
            name, block, slot = m.group(1), "GROUP", int(m.group(2))
    else:
        m = _BLOCK_PAYEE.search(h)
        if m:
            name, block, slot = m.group(3), m.group(1), int(m.group(2))
    if m:
        for fld, word in PAYEE_FIELDS.items():
            if (name == word) if fld == "payee" else (word in name):
                add("payees", fld, "last", block, slot)

    m = _EXPENSE.match(h)
    if m:
        block, name, slot = m.group(1), m.group(2), int(m.group(3))
        fld = "expense" if name == "費目" else "use" if name == "使途" else \
            "amount" if name.startswith("金額") else None
        if fld:
            add("expense_uses", fld, "last", block, slot)

    m = _CONTRACT.match(h)
    if m:
        slot, name = int(m.group(1)), m.group(2)
        for fld, word in CONTRACT_FIELDS.items():
            if word in name:
                add("multi_year_contracts", fld, "last", None, slot)

    if h in ("備考", "備考--"):
        add("remarks", "remarks_main", "first")
    if "その他の指摘事項" in h:
        add("remarks", "other_findings", "first")
    return out


def header_spec_batches(repairs: Sequence[tuple[str, str]]):
    """A ``mapInPandas`` function: catalog rows in, one row per matched rule out.

    Input columns: review_year, file, sheet, position, header, sheet_has_reiwa,
    sheet_group_payees.  Headers are cleaned with the full cleaning chain first.
    """
    clean = text_cleaner(repairs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["review_year", "file", "sheet", "position", "h", "tbl", "field", "pick",
                "block", "slot"]
        for b in batches:
            rows = []
            for y, f, s, p, header, reiwa, group in zip(
                    b["review_year"], b["file"], b["sheet"], b["position"], b["header"],
                    b["sheet_has_reiwa"], b["sheet_group_payees"]):
                h = clean(header)
                for tbl, fld, pick, block, slot in classify_header(h, bool(reiwa), bool(group)):
                    rows.append((y, f, s, p, h, tbl, fld, pick, block, slot))
            out = pd.DataFrame(rows, columns=cols)
            out["slot"] = out["slot"].astype("Int32")
            yield out
    return run
