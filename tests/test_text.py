"""The cleaning chain: stated value cases, and the column expression against the string function."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from kohyo.functions.text import (changeable_text, clean_column, clean_text, convert_era_years, era_to_gregorian, fold_text,
                                  order_repairs, repair_spellings, unify_dashes_spaces)
from kohyo.functions.values import parse_number, parse_year

REPAIRS = order_repairs([
    (1, "エネルギ-", "エネルギー"), (2, "スポ-ツ", "スポーツ"), (3, "フォロ-アップ", "フォローアップ"),
    (4, "デ-タ", "データ"), (5, "コミュニケ-ション", "コミュニケーション"),
])


@pytest.mark.parametrize("raw, expected", [
    ("エネルギ-政策", "エネルギー政策"),
    ("フォロ-アップ会議", "フォローアップ会議"),
    ("テスト-ケース", "テスト-ケース"),
    ("スポ-ツ振興　基本方針", "スポーツ振興 基本方針"),
    ("コミュニケ-ション（リスク‐マネジメント）", "コミュニケーション(リスク-マネジメント)"),
    ("H25~28年", "2013-2016年"),
    ("平成25年〜28年度", "2013年-28年度"),
    ("①事業概要", "1事業概要"),
    ("デ―タ", "デ-タ"),
    ("  ", "  "),
    ("", ""),
    (None, None),
    ("行\n\n改行\t", "行 改行"),
])
def test_clean_text_cases(raw, expected):
    assert clean_text(raw, REPAIRS) == expected


def test_range_with_wave_dash_becomes_hyphen():
    # The range is written with 〜, which the dash step turns into '-'.
    assert clean_text("H25〜28年", REPAIRS) == "2013-2016年"


@pytest.mark.parametrize("raw, expected", [
    ("平成25年", "2013年"), ("H25年", "2013年"), ("令和元年度", "2019年度"),
    ("昭和64年", "1989年"), ("AH25年", "AH25年"), ("R2年", "2020年"),
])
def test_era_years(raw, expected):
    assert era_to_gregorian(fold_text(raw)) == expected


def test_cleaning_is_applied_once_not_idempotent():
    once = clean_text("デ―タ", REPAIRS)
    assert once == "デ-タ"
    assert clean_text(once, REPAIRS) == "データ"


def test_repair_order_longest_first_then_position():
    rules = order_repairs([(2, "ab", "X"), (1, "abc", "Y"), (3, "cd", "Z")])
    assert rules == [("abc", "Y"), ("ab", "X"), ("cd", "Z")]


def test_column_matches_string_function(spark):
    # Made-up cell text for the test, with odd rows: blanks, NULL, full-width and circled digits.
    samples = ["エネルギ-政策", "スポ-ツ振興　基本方針", "H25~28年", "令和元年度", "①②", "ＡＢＣ１２３",
               "  ", "", None, "a　\tb", "ﾃﾞｰﾀ", "コミュニケ-ション（リスク‐マネジメント）", "R3年", "T1年"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = [r[0] for r in df.select(clean_column(df.v, REPAIRS)).collect()]
    assert got == [clean_text(s, REPAIRS) for s in samples]


def test_lenient_numbers_and_years(spark):
    rows = [("1,234円",), ("95%",), ("-",), ("",), ("１２",), (" 12.5 ",), ("平成2013年度",), ("-3.7",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(parse_number(df.v).cast("double").alias("n"), parse_year(df.v).alias("y")).collect()
    assert [r.n for r in got] == [1234.0, None, None, None, None, 12.5, None, -3.7, None]
    assert [r.y for r in got] == [1234, None, None, None, None, 12, 2013, -3, None]


def test_gate_skips_python_for_stable_text(spark):
    # Made-up cell text: every value is already NFKC-stable and has no era year,
    # so no step of the chain changes it and each value passes through.
    samples = ["事業の目的", "abc-def", "ひらがなとカタカナー", "予算 2020年度", "〜「」", None]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = [r[0] for r in df.select(clean_column(df.v, REPAIRS)).collect()]
    assert got == [clean_text(s, REPAIRS) for s in samples]


def test_whole_chain_is_one_step_and_equals_its_parts(spark):
    # Made-up cell text: repairs that meet other steps, odd spaces, eras without years.
    samples = ["デ-タ　エネルギ-", "Ｈ２５～２８年", "平成元", "昭和64年-令和2年", "\x85行\u2028末\xa0", "\x1c", "フォロ-アップ―①", "a b", " - ", None]
    df = spark.createDataFrame([(s,) for s in samples], "v string").repartition(1).cache()
    parts = unify_dashes_spaces(repair_spellings(convert_era_years(df.v), REPAIRS))
    assert [r.a == r.b for r in df.select(clean_column(df.v, REPAIRS).alias("a"), parts.alias("b")).collect()] == [True] * len(samples)
    plan = df.select(clean_column(df.v, REPAIRS))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan and "replace(" not in plan


def test_only_text_that_can_change_is_cleaned():
    # Made-up cell text: the last sound mark joins the letter before it.
    changed = ["（株）", "①", "平成元年", "H25~28年", "デ-タ", "a  b", " a", "a ", "a\n", "か\u3099", "〜"]
    kept = ["", "事業の目的。", "2,020年度-1", "a b", "データ", "平成の年"]
    pattern = changeable_text([("デ-タ", "データ")])
    assert pc.match_substring_regex(pa.array(changed + kept), pattern).to_pylist() == [True] * len(changed) + [False] * len(kept)
    assert [clean_text(text, [("デ-タ", "データ")]) for text in ("か\u3099（①）", "H25~28年と令和元年")] == ["が(1)", "2013-2016年と2019年"]
