"""Keyword search across every cleaned cell of the review sheets.

Cells are matched against a short caller-supplied keyword list with built-in
``contains`` on lower-cased text (Unicode-aware), so the scan stays in
generated code; per-project results are aggregated with the project rows
joined on the source-row key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kohyo.sources.cells import ROW_KEY

CONTEXT_CHARS = 50


def search_all_columns(cells: DataFrame, ids: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per keyword and review year: projects with the keyword in any cell, and hit cells.

    ``cells`` are cleaned review-sheet cells; ``ids`` the project rows.  Every
    keyword gets a row (zeros allowed) for every review year present in ``ids``.
    """
    lowered = F.lower(F.col("value"))
    hits = F.filter(F.array(*[F.lit(k) for k in keywords]), lambda k: F.instr(lowered, F.lower(k)) > 0)
    hit_cells = cells.where(F.col("value").isNotNull()).select(
        *ROW_KEY, F.explode(hits).alias("keyword"))
    per_project = hit_cells.join(ids, ROW_KEY).groupBy("keyword", "review_year").agg(
        F.count_distinct("project_id").alias("projects"), F.count(F.lit(1)).alias("cells"))
    # Every (keyword, year) pair: the short keyword list expanded on each present year.
    grid = ids.select("review_year").distinct().select(
        F.explode(F.array(*[F.lit(k) for k in keywords])).alias("keyword"), "review_year")
    return grid.join(per_project, ["keyword", "review_year"], "left").select(
        "keyword", "review_year",
        F.coalesce("projects", F.lit(0)).cast("long").alias("projects"),
        F.coalesce("cells", F.lit(0)).cast("long").alias("cells"))


def keyword_context(cells: DataFrame, ids: DataFrame, keyword: str) -> DataFrame:
    """Per project with a hit: the hit columns' cleaned headers and text around the first hit.

    ``cells`` are cleaned review-sheet cells with cleaned ``header``.
    """
    pos = F.instr(F.lower(F.col("value")), F.lower(F.lit(keyword)))
    hit = cells.where(F.col("value").isNotNull()).select(
        *ROW_KEY, "position", "header", "value", pos.alias("at")).where(F.col("at") > 0)
    start = F.greatest(F.lit(1), F.col("at") - CONTEXT_CHARS)
    context = F.substring(F.col("value"), start, F.col("at") + CONTEXT_CHARS - start)
    per_row = hit.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(F.struct("position", "header"))).alias("_h"),
        F.min(F.struct("position", context.alias("context"))).alias("_first"))
    return per_row.join(ids, ROW_KEY).select(
        "review_year", "project_id",
        F.transform("_h", lambda s: s["header"]).alias("columns"),
        F.col("_first.context").alias("context"))
