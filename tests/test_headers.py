"""Header rules: which cleaned header feeds which table field."""

from kohyo.functions.headers import budget_year, classify_header


def fields(h, **flags):
    return {(t, f, b, s) for t, f, _, b, s in classify_header(h, **flags)}


def test_budget_years_from_labels():
    assert budget_year("2013", False) == 2013
    assert budget_year("23", True) == 2011
    assert budget_year("2", True) == 2020
    assert budget_year("2", False) == 1990


def test_budget_measures():
    assert fields("予算-2013年度-当初予算") == {("budgets", "initial", None, 2013)}
    assert fields("予算-5年度-執行率", sheet_has_reiwa=True) == {("budgets", "execution_rate", None, 2023)}
    assert fields("予算-2020年度-計") == {("budgets", "total", None, 2020)}
    assert fields("予算-2020年度-前年度から繰越し") == {("budgets", "carried_in", None, 2020)}


def test_payee_layouts():
    block = "支出先上位10者リスト-B.支払先-3-支出額(百万円)-01"
    assert fields(block) == {("payees", "amount", "B", 3)}
    assert fields("支出先上位10者リスト-A.支払先-10-支出先") == {("payees", "payee", "A", 10)}
    group = "支出先上位10者リスト-グループ-支出先-2"
    assert fields(group, sheet_group_payees=True) == {("payees", "payee", "GROUP", 2)}
    assert fields(group) == set()


def test_budget_lines_two_layouts():
    a = "2023・2024年度予算内訳(単位:百万円)-歳出予算項・目-(項)-01"
    assert fields(a) == {("budget_items", "heading", None, 1)}
    b = "2022・2023年度予算内訳(単位:百万円)-2023年度要求-02"
    assert fields(b) == {("budget_items", "requested", None, 2)}


def test_shared_and_overview_columns():
    assert ("common", "raw_ministry", None, None) in fields("府省庁")
    assert fields("府省庁の建制順") == set()
    assert fields("事業終了(予定)年度") == {("projects", "end_year", None, None)}
    assert fields("開始年度不明") == {("projects", "start_unknown", None, None)}
    assert fields("課") == {("common", "section", None, None)}


def test_contracts_expenses_related_remarks():
    assert fields("国庫債務負担行為等による契約先上位10者リスト-4-契約額(百万円)") == \
        {("multi_year_contracts", "amount", None, 4)}
    assert fields("費目・使途-D.支払先-金額(百万円)-03") == {("expense_uses", "amount", "D", 3)}
    assert fields("費目・使途-E.支払先-費目-01") == set()
    assert fields("関連する過去のレビューシートの事業番号-2021年度-02") == \
        {("related_projects", "related_id", "2021年度過去事業", 2)}
    assert fields("備考--") == {("remarks", "remarks_main", None, None)}
