"""Newer-release cleaning and units, and the keyword search windows, on hand-built rows."""

from decimal import Decimal

from kohyo.operators.published import normalize_published_budgets
from kohyo.operators.search import keyword_context, search_all_columns

BUDGET_COLUMNS = ["project_code", "project_name", "ministry_name", "bureau_name", "account_kind",
                  "fiscal_year", "initial_total", "supplementary_total", "carried_in_total",
                  "carried_out_total", "reserve_total", "budget_total", "executed_total", "execution_ratio"]


def test_release_amounts_become_million_yen(spark):
    # Made-up release rows for the test, including blanks and full-width text.
    rows = [
        ("0012", "スポ-ツ振興　事業", "文部科学省", "スポーツ庁", "一般会計", "2024",
         "29,457,000", "", "-", None, "0", "30,000,000", "27000000", "0.9"),
        ("0013", "  ", "文部科学省", "", "一般会計", "２０２５", "1円", "x", "", "", "", "", "", "abc"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in BUDGET_COLUMNS))
    got = {r.project_id: r for r in normalize_published_budgets(df, [("スポ-ツ", "スポーツ")]).collect()}
    a = got["0012"]
    assert (a.project_name, a.budget_year, a.initial, a.total, a.executed) == (
        "スポーツ振興 事業", 2024, Decimal("29.457000"), Decimal("30.000000"), Decimal("27.000000"))
    assert (a.supplementary, a.carried_in, a.carried_out, a.reserve) == (None, None, None, Decimal("0E-6"))
    assert abs(a.execution_rate - 90.0) < 1e-9
    b = got["0013"]
    assert (b.project_name, b.bureau, b.budget_year, b.initial, b.execution_rate) == (
        None, None, 2025, Decimal("0.000001"), None)


def test_keyword_windows_and_counts(spark):
    long_text = "あ" * 60 + "スポーツ" + "い" * 70
    cells = spark.createDataFrame(
        [(2020, "f", "s", 1, 3, "概要", long_text), (2020, "f", "s", 1, 1, "事業名", "スポーツ振興"),
         (2020, "f", "s", 2, 1, "事業名", "その他"), (2021, "f2", "s", 1, 1, "事業名", None)],
        "review_year int, file string, sheet string, row bigint, position int, header string, value string")
    ids = spark.createDataFrame([(2020, "f", "s", 1, 1), (2020, "f", "s", 2, 2), (2021, "f2", "s", 1, 1)],
                                "review_year int, file string, sheet string, row bigint, project_id bigint")
    ctx = keyword_context(cells, ids, "スポーツ").collect()
    assert [(r.review_year, r.project_id, r.columns, r.context) for r in ctx] == [
        (2020, 1, ["事業名", "概要"], "スポーツ振興")]
    window = keyword_context(cells.where("position = 3"), ids, "スポーツ").first().context
    assert window == "あ" * 50 + "スポーツ" + "い" * 46
    counts = {(r.keyword, r.review_year): (r.projects, r.cells)
              for r in search_all_columns(cells, ids, ["スポーツ", "議員"]).collect()}
    assert counts == {("スポーツ", 2020): (1, 2), ("スポーツ", 2021): (0, 0),
                      ("議員", 2020): (0, 0), ("議員", 2021): (0, 0)}


def test_harmonize_units_uses_the_declared_unit(spark, small_dir):
    from kohyo import jobs

    factors = {r.review_year: r.f for r in jobs.harmonize_units(spark, small_dir)
               .groupBy("review_year").agg({"unit_factor": "max"}).withColumnRenamed("max(unit_factor)", "f")
               .collect()}
    # The newer release is declared in yen; the sheets in million yen.
    assert factors.pop(2024) == 1_000_000
    assert set(factors.values()) == {1}
