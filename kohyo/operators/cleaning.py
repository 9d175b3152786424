"""Cleaning jobs over the whole cell table.

Each job keeps one row per cell key ``(file, sheet, row, position)`` and
rewrites text with the column expressions of ``kohyo.functions.text``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kohyo.functions import text as T
from kohyo.functions.values import MONEY, parse_number, parse_year
from kohyo.sources.cells import CELL_KEY, ROW_KEY


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per cell key; equal keys are exact copies."""
    return cells.repartition(*ROW_KEY).dropDuplicates(CELL_KEY)


def normalize_cells(cells: DataFrame, repairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Clean every header and value with the full chain (see ``kohyo.functions.text``)."""
    return cells.select(
        "review_year", *CELL_KEY,
        T.clean_column(F.col("header"), repairs).alias("header"),
        T.clean_column(F.col("value"), repairs).alias("value"),
    )


def fold_unicode(cells: DataFrame) -> DataFrame:
    return distinct_cells(cells).select(*CELL_KEY, T.fold_unicode(F.col("value")).alias("value"))


def convert_era_years(cells: DataFrame) -> DataFrame:
    return distinct_cells(cells).select(*CELL_KEY, T.convert_era_years(F.col("value")).alias("value"))


def repair_spellings(cells: DataFrame, repairs: Sequence[tuple[str, str]]) -> DataFrame:
    repaired = T.repair_spellings(F.col("value"), repairs)
    return distinct_cells(cells).select(
        *CELL_KEY, repaired.alias("value"),
        F.coalesce(repaired != F.col("value"), F.lit(False)).alias("changed"))


def unify_dashes_spaces(cells: DataFrame) -> DataFrame:
    return distinct_cells(cells).select(*CELL_KEY, T.unify_dashes_spaces(F.col("value")).alias("value"))


def coerce_amounts(cells: DataFrame) -> DataFrame:
    v = F.col("value")
    return distinct_cells(cells).select(
        *CELL_KEY, parse_number(v).cast(MONEY).alias("number"), parse_year(v).alias("year"))


# Reference SQL (DuckDB dialect) for ``coerce_amounts``: Unicode whitespace as Java's (?U)\s
# knows it is spelled out, and the integer part is truncated explicitly.
_WS = "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

COERCE_AMOUNTS_SQL = f"""
WITH cells AS (SELECT DISTINCT file, sheet, row, position, value FROM sheet_cells),
stripped AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(value, '[,円]', '', 'g'), '^{_WS}+', ''),
                             '{_WS}+$', '') AS t
    FROM cells
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(28,6)) END
        AS number
    FROM stripped
)
SELECT file, sheet, row, position, number,
    CASE WHEN number IS NOT NULL THEN TRY_CAST(trunc(number) AS INTEGER)
         WHEN regexp_extract(value, '([0-9]{{4}})', 1) <> ''
         THEN TRY_CAST(regexp_extract(value, '([0-9]{{4}})', 1) AS INTEGER) END AS year
FROM parsed
"""
