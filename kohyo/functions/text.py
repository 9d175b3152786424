"""Text cleaning for disclosure sheets, as column expressions.

The cleaning chain runs, exactly once and in this order:

1. circled numbers ①-⑳ become 1-20, then Unicode NFKC;
2. Japanese era years (ranges first, then single years) become Gregorian years;
3. literal spelling repairs, longest wrong form first, ties by dictionary position;
4. every dash variant becomes a hyphen-minus (the long vowel ー stays);
5. every whitespace run becomes one space and the ends are trimmed.

NULL, empty and whitespace-only text is returned unchanged.  The chain is not
idempotent (step 4 can create a repairable form after step 3 has run), so clean
exactly once.

Steps 1 and 2 need Unicode normalisation and arithmetic on regex groups, which
Spark SQL lacks.  The whole chain therefore runs in one Arrow UDF, once for each
distinct text of a batch that it can change; as some thirty built-in expressions, steps 3-5 took
several times as long.  The single steps are also available as column expressions.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import StringType
from pyspark import cloudpickle

# The UDFs below travel to Python workers by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dash-like characters unified to '-': U+2010 U+2011 U+2012 U+2013 U+2014 U+2015
# U+2212 U+2500 U+2501 U+FF5E U+301C.  The long vowel ー (U+30FC) is not one of them.
DASH_CHARACTERS = "‐‑‒–—―−─━～〜"

# First Gregorian year of each Japanese era, by kanji name and by Latin letter.
ERA_START_YEARS = {
    "明治": 1868, "M": 1868,
    "大正": 1912, "T": 1912,
    "昭和": 1926, "S": 1926,
    "平成": 1989, "H": 1989,
    "令和": 2019, "R": 2019,
}

# An era is a kanji era name, or a Latin era letter not directly preceded by a Latin letter.
_ERA = r"(明治|大正|昭和|平成|令和|(?<![A-Za-z])[MTSHR])"
_ERA_NUMBER = r"(\d{1,2}|元)"
# Neither form can stand inside the other, so ranges and single years are found in one pass.
_ERA_YEARS = re.compile(_ERA + _ERA_NUMBER + f"(?:[-~〜～]{_ERA_NUMBER})?年")
# The last character of an era before a number: text without it holds no era year.
_ERA_END = re.compile(r"[治正和成MTSHR][\d元]")
# Characters besides ASCII and the dash 〜 that NFKC leaves unchanged and that never start a fold: the CJK
# punctuation 、。〃 and 々 to U+301B, hiragana ぁ-ゖ ゝ ゞ, katakana ァ-ヺ ー ヽ ヾ and the CJK unified ideographs.
_STABLE = "\u3001-\u3003\u3005-\u301B\u3041-\u3096\u309D\u309E\u30A1-\u30FA\u30FC-\u30FE\u4E00-\u9FFF"
_UNSTABLE_RUN = re.compile(f"(?s:.?)[^\0-\x7F\u301C{_STABLE}]+")
_DASH = re.compile(f"[{DASH_CHARACTERS}]")
# Unicode whitespace, the same characters as in UNICODE_SPACE_RUN below.
_SPACE_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

# Java regex for one or more Unicode whitespace characters (U+3000, tabs, newlines included).
UNICODE_SPACE_RUN = r"(?U)\s+"


def _era_number(token: str) -> int:
    return 1 if token == "元" else int(token)


def _to_gregorian(match: re.Match) -> str:
    before = ERA_START_YEARS[match.group(1)] - 1
    first, last = match.group(2, 3)
    return f"{before + _era_number(first)}〜{before + _era_number(last)}年" if last else f"{before + _era_number(first)}年"


def fold_text(text: str | None) -> str | None:
    """Circled numbers to digits, then NFKC."""
    if text is None:
        return None
    # NFKC makes ① a 1, too. It is slow, so it gets only the characters that it may change, each
    # stretch with the character before it, which may take up a sound mark.
    return _UNSTABLE_RUN.sub(lambda m: unicodedata.normalize("NFKC", m.group(0)), text)


def era_to_gregorian(text: str | None) -> str | None:
    """Rewrite era ranges, then single era years, as Gregorian years."""
    if text is None:
        return None
    return _ERA_YEARS.sub(_to_gregorian, text)


def text_cleaner(repairs: Sequence[tuple[str, str]] = ()) -> Callable[[str | None], str | None]:
    """The whole cleaning chain as a function of one string; `repairs` must already be ordered."""
    rules = [(wrong, right) for wrong, right in repairs if wrong]
    # A repair can make text for a later one, but the first needs a wrong form in the text itself.
    any_wrong = re.compile("|".join(re.escape(wrong) for wrong, _ in rules) or "(?!)")

    def clean(text: str | None) -> str | None:
        if not text or text.isspace() and _SPACE_RUN.fullmatch(text):
            return text
        text = fold_text(text)
        if _ERA_END.search(text):
            text = era_to_gregorian(text)
        if any_wrong.search(text):
            for wrong, right in rules:
                text = text.replace(wrong, right)
        return _SPACE_RUN.sub(" ", _DASH.sub("-", text)).strip(" ")

    return clean


def clean_text(text: str | None, repairs: Sequence[tuple[str, str]] = ()) -> str | None:
    """The whole cleaning chain on one string, for constants such as expected header names."""
    return text_cleaner(repairs)(text)


def _map_non_ascii(series: pd.Series, func) -> pd.Series:
    """Apply `func` once per distinct string of a batch; ASCII text is a fixed point.

    NULL stays NULL, also when a whole batch is NULL (rows gated out by the caller).
    """
    out = series.astype(object)
    present = out.notna()
    if present.any():
        mapping = {u: (u if u.isascii() else func(u)) for u in out[present].unique()}
        out[present] = out[present].map(mapping)
    return out


@pandas_udf(StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return _map_non_ascii(values, fold_text)


@pandas_udf(StringType())
def _fold_and_era_udf(values: pd.Series) -> pd.Series:
    return _map_non_ascii(values, lambda s: era_to_gregorian(fold_text(s)))


@pandas_udf(StringType())
def _era_udf(values: pd.Series) -> pd.Series:
    return _map_non_ascii(values, era_to_gregorian)


# Text made only of characters that NFKC leaves unchanged needs no Unicode folding.
_NFKC_STABLE = f"^[\\x00-\\x7F\u301C{_STABLE}]*$"
# An era name or letter followed by a digit or 元: the only text the era step can change.
_ERA_HINT = "(明治|大正|昭和|平成|令和|[MTSHR])[0-9元]"


def _needs_fold(col: Column) -> Column:
    return ~col.rlike(_NFKC_STABLE)


def _gated(udf, col: Column, needs: Column) -> Column:
    """Run ``udf`` only on text that it can change; other rows cross to Python as NULL."""
    return F.coalesce(udf(F.when(needs, col)), col)


def fold_unicode(col: Column) -> Column:
    """Circled numbers to digits and NFKC (full-width to ASCII, half-width kana to full-width)."""
    return _gated(_fold_udf, col, _needs_fold(col))


def convert_era_years(col: Column) -> Column:
    """Fold, then rewrite era ranges and single era years as Gregorian years."""
    return _gated(_fold_and_era_udf, col, _needs_fold(col) | col.rlike(_ERA_HINT))


def order_repairs(rules: Iterable[tuple[int, str, str]]) -> list[tuple[str, str]]:
    """Order (position, wrong, right) rules: longest wrong first, ties by position."""
    ordered = sorted(rules, key=lambda r: (-len(r[1]), r[0]))
    return [(wrong, right) for _, wrong, right in ordered]


def repair_spellings(col: Column, repairs: Sequence[tuple[str, str]]) -> Column:
    """Apply ordered literal (wrong, right) replacements one after another."""
    out = col
    for wrong, right in repairs:
        out = F.replace(out, F.lit(wrong), F.lit(right))
    return out


def unify_dashes(col: Column) -> Column:
    return F.translate(col, DASH_CHARACTERS, "-" * len(DASH_CHARACTERS))


def collapse_spaces(col: Column) -> Column:
    """Every Unicode whitespace run becomes one space; both ends trimmed."""
    return F.trim(F.regexp_replace(col, UNICODE_SPACE_RUN, " "))


def unify_dashes_spaces(col: Column) -> Column:
    return collapse_spaces(unify_dashes(col))


def is_blank_text(col: Column) -> Column:
    """NULL, empty or whitespace-only text (Unicode whitespace)."""
    return ~F.coalesce(col.rlike(r"(?U)\S"), F.lit(False))


def changeable_text(repairs: Sequence[tuple[str, str]]) -> str:
    """Pattern found in every text that the cleaning chain changes (and in some that it leaves as they are)."""
    return "|".join([f"[^ -~{_STABLE}]", "^ ", " $", "  ", _ERA_END.pattern, *[re.escape(wrong) for wrong, _ in repairs if wrong]])


def clean_column(col: Column, repairs: Sequence[tuple[str, str]]) -> Column:
    """The full cleaning chain; `repairs` ordered with `order_repairs`."""
    clean, changeable = text_cleaner(repairs), changeable_text(repairs)

    def clean_batch(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        texts = encoded.dictionary
        # Arrow finds the texts to clean many times faster than Python passes over the others.
        found = pc.match_substring_regex(texts, changeable)
        cleaned = pa.array(map(clean, texts.filter(found).to_pylist()), texts.type)
        return pc.replace_with_mask(texts, found, cleaned).take(encoded.indices)

    return arrow_udf(clean_batch, StringType())(col)


def collect_repairs(repairs_df) -> list[tuple[str, str]]:
    """Ordered rules from a (position, wrong, right) table.

    The dictionary is a fixed lookup list of tens of rules, read once to build a
    chain of built-in replace expressions.
    """
    rows = repairs_df.select("position", "wrong", "right").collect()
    return order_repairs((r["position"], r["wrong"], r["right"]) for r in rows)
