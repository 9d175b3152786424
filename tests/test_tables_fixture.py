"""The twelve-table reshape on a small hand-built review sheet with the awkward cases."""

from datetime import datetime
from decimal import Decimal

import pytest

from kohyo.operators.reshape import ReviewBuild
from kohyo.sources.cells import cells_by_year

# Made-up review sheet for the test: two projects, headers as delivered (before cleaning).
HEADERS = [
    "事業名", "府省庁", "局・庁", "根拠法令", "関係する計画", "補助率等",
    "予算-令和2年度-当初予算", "予算-2年度-執行額", "予算-令和3年度-当初予算",
    "支出先上位１０者リスト-A.支払先-2-支出先", "支出先上位１０者リスト-A.支払先-2-法人番号",
    "支出先上位１０者リスト-A.支払先-2-支出額（百万円）",
    "支出先上位１０者リスト-A.支払先-10-支出先", "支出先上位１０者リスト-A.支払先-10-支出額（百万円）",
    "支出先上位１０者リスト-B.支払先-1-支出先",
    "備考", "その他の指摘事項", "関連する過去のレビューシートの事業番号-2021年度-02",
    "関連する過去のレビューシートの事業番号-2021年度-01",
]
ROWS = {
    1: ["スポ-ツ振興　事業", "文科省", "スポーツ庁",
        "スポーツ基本法(平成23年法律第78号)第5条第2項", "基本計画 https://example.org/plan、詳細",
        "補助率：1/2、補助上限:500万円", "1,234円", "1,000", "0",
        "株式会社A", "0123456789012", "12.5", "株式会社J", "3", "N/A",
        "特になし", "指摘あり", "0002", "-"],
    2: ["未知の事業", "未知省", "-", "-", "", "定額", "-", "0", "0",
        "-", "", "", "", "", "有限会社B", "", "", "", "0001"],
}
ALIASES = [("文科省", "文部科学省")]
MINISTRIES = [(1, "文部科学省")]


@pytest.fixture(scope="module")
def build(spark):
    stamp = datetime(2021, 1, 5)
    cells = [(2020, "review_2020.xlsx", "レビューシート", r, p, h, v, stamp)
             for r, values in ROWS.items() for p, (h, v) in enumerate(zip(HEADERS, values), 1)]
    df = spark.createDataFrame(cells, "review_year int, file string, sheet string, row bigint, "
                                      "position int, header string, value string, modified_at timestamp")
    manifest = spark.createDataFrame([], "file_name string, review_year int, amount_unit string")
    aliases = spark.createDataFrame(ALIASES, "alias string, ministry string")
    ministries = spark.createDataFrame(MINISTRIES, "ministry_order int, ministry string")
    repairs = [("スポ-ツ", "スポーツ")]
    return ReviewBuild(cells_by_year(df, manifest), repairs, ministries, aliases)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_common_columns_resolve_and_clean(build):
    got = rows(build.common_columns(), "project_id", "project_name", "ministry", "ministry_order", "bureau")
    assert got == [(1, "スポーツ振興 事業", "文部科学省", 1, "スポーツ庁"), (2, "未知の事業", "未知省", None, None)]


def test_budget_years_measures_and_empty_rows(build):
    got = rows(build.budgets(), "project_id", "budget_year", "initial", "executed")
    # 令和2年度 and the bare 2年度 (a sheet with 令和 headers) are both 2020; all-zero years are dropped.
    assert got == [(1, 2020, Decimal("1234.000000"), Decimal("1000.000000"))]


def test_payee_slots_kept_as_written(build):
    got = rows(build.payees(), "project_id", "block", "slot", "payee", "corporate_number", "amount")
    assert got == [
        (1, "A", 2, "株式会社A", "0123456789012", Decimal("12.500000")),
        (1, "A", 10, "株式会社J", None, Decimal("3.000000")),
        (2, "B", 1, "有限会社B", None, None),
    ]


def test_law_plan_and_subsidy_parsing(build):
    laws = rows(build.policies_laws().where("kind = 'law'"), "project_id", "law_name", "law_number",
                "article", "paragraph", "item")
    assert laws == [(1, "スポーツ基本法", "2011年法律第78号", "5", "2", None)]
    plans = rows(build.policies_laws().where("kind = 'plan'"), "project_id", "plan_name", "plan_url")
    assert plans == [(1, "基本計画 、詳細", "https://example.org/plan")]
    sub = rows(build.subsidy_terms(), "project_id", "rate", "cap")
    assert sub == [(1, "1/2", "500万円"), (2, "定額", None)]


def test_related_remarks_and_ids(build):
    assert rows(build.related_projects(), "project_id", "seq", "related_id", "relation") == [
        (1, 1, "0002", "2021年度過去事業"), (2, 1, "0001", "2021年度過去事業")]
    remarks = dict(rows(build.remarks(), "project_id", "remarks"))
    assert remarks == {1: "特になし\n\n【その他の指摘事項】\n指摘あり", 2: None}
