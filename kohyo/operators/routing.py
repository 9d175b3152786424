"""Sheet routing and project identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kohyo.operators.numbering import dense_number

# Header words that mark a review sheet (three needed) or a segment sheet (two needed).
REVIEW_WORDS = ["事業名", "府省", "事業の目的", "予算", "執行"]
SEGMENT_WORDS = ["セグメント", "達成目標", "測定指標"]


def route_sheets(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label each (review_year, file, sheet) review, segment or unknown.

    The sheet name decides first; otherwise the raw headers do.  Only the
    catalog (one row per column) and per-sheet row counts are aggregated;
    ``rows`` holds the (review_year, file, sheet, row) of the cells.
    """
    words = catalog.groupBy("review_year", "file", "sheet").agg(
        *[F.max(F.col("header").contains(w).cast("int")).alias(f"r{i}") for i, w in enumerate(REVIEW_WORDS)],
        *[F.max(F.col("header").contains(w).cast("int")).alias(f"s{i}") for i, w in enumerate(SEGMENT_WORDS)],
    )
    review_hits = sum(F.col(f"r{i}") for i in range(len(REVIEW_WORDS)))
    segment_hits = sum(F.col(f"s{i}") for i in range(len(SEGMENT_WORDS)))
    name = F.col("sheet")
    lower = F.lower(name)
    sheet_type = (
        F.when(name.contains("レビューシート") | lower.contains("review"), "review")
        .when(name.contains("セグメント") | lower.contains("segment"), "segment")
        .when(review_hits >= 3, "review")
        .when(segment_hits >= 2, "segment")
        .otherwise("unknown")
    )
    counts = rows.groupBy("review_year", "file", "sheet").agg(F.count_distinct("row").alias("source_rows"))
    return (
        words.select("review_year", "file", "sheet", sheet_type.alias("sheet_type"))
        .join(counts, ["review_year", "file", "sheet"], "left")
        .select("review_year", "file", "sheet", "sheet_type",
                F.coalesce("source_rows", F.lit(0)).alias("source_rows"))
    )


def project_ids(review_rows: DataFrame) -> DataFrame:
    """Number the distinct (file, sheet, row) of a year's review sheets 1..N.

    Ordered by file, sheet (code point order) and row; numbering restarts each
    year.  Uses range-partitioned numbering so a huge year or workbook is
    split across tasks.
    """
    rows = review_rows.select("review_year", "file", "sheet", "row").distinct()
    return dense_number(rows, ["review_year"], ["file", "sheet", "row"], "project_id").select(
        "review_year", "file", "sheet", "row", "project_id")


# Reference SQL (DuckDB dialect) for the sheet labels and project numbering above.
ROUTE_SHEETS_SQL = """
WITH cells AS (
    SELECT DISTINCT CAST(COALESCE(m.review_year, c.review_year) AS INTEGER) AS review_year,
           c.file, c.sheet, c.row, c.position, c.header
    FROM sheet_cells c LEFT JOIN release_manifest m ON m.file_name = c.file
), sheets AS (
    SELECT review_year, file, sheet, COUNT(DISTINCT row) AS source_rows,
        MAX(CASE WHEN header LIKE '%事業名%' THEN 1 ELSE 0 END)
      + MAX(CASE WHEN header LIKE '%府省%' THEN 1 ELSE 0 END)
      + MAX(CASE WHEN header LIKE '%事業の目的%' THEN 1 ELSE 0 END)
      + MAX(CASE WHEN header LIKE '%予算%' THEN 1 ELSE 0 END)
      + MAX(CASE WHEN header LIKE '%執行%' THEN 1 ELSE 0 END) AS review_hits,
        MAX(CASE WHEN header LIKE '%セグメント%' THEN 1 ELSE 0 END)
      + MAX(CASE WHEN header LIKE '%達成目標%' THEN 1 ELSE 0 END)
      + MAX(CASE WHEN header LIKE '%測定指標%' THEN 1 ELSE 0 END) AS segment_hits
    FROM cells GROUP BY review_year, file, sheet
)
SELECT review_year, file, sheet,
    CASE WHEN sheet LIKE '%レビューシート%' OR lower(sheet) LIKE '%review%' THEN 'review'
         WHEN sheet LIKE '%セグメント%' OR lower(sheet) LIKE '%segment%' THEN 'segment'
         WHEN review_hits >= 3 THEN 'review'
         WHEN segment_hits >= 2 THEN 'segment'
         ELSE 'unknown' END AS sheet_type,
    source_rows
FROM sheets
"""

PROJECT_IDS_SQL = f"""
WITH routes AS ({ROUTE_SHEETS_SQL}),
rows AS (
    SELECT DISTINCT CAST(COALESCE(m.review_year, c.review_year) AS INTEGER) AS review_year,
           c.file, c.sheet, c.row
    FROM sheet_cells c LEFT JOIN release_manifest m ON m.file_name = c.file
)
SELECT r.review_year, r.file, r.sheet, r.row,
       ROW_NUMBER() OVER (PARTITION BY r.review_year ORDER BY r.file, r.sheet, r.row) AS project_id
FROM rows r
JOIN routes s ON s.review_year = r.review_year AND s.file = r.file AND s.sheet = r.sheet
WHERE s.sheet_type = 'review'
"""
