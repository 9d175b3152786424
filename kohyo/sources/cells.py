"""The cell table: one row per non-absent cell of every sheet.

All reshaping, profiling and vocabulary work starts here.  Cells are
hash-partitioned once by source row ``(file, sheet, row)``; deduplication,
per-row aggregation and the reshaping into slot records then run inside those
partitions without a further shuffle of the cells.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["file", "sheet", "row"]
CELL_KEY = ["file", "sheet", "row", "position"]


def small_lookup(df: DataFrame) -> DataFrame:
    """A join side whose size grows with columns or files, not with cells.

    No eager count is taken: with adaptive execution on, Spark runs the side's
    shuffle stage first and turns the join into a broadcast hash join only when
    the measured size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``;
    above it both sides stay shuffled.  The size check therefore uses real
    runtime statistics and costs no extra pass over the input.
    """
    return df


def fixed_lookup(df: DataFrame) -> DataFrame:
    """Broadcast one of the fixed lookup lists (ministries, aliases, repairs).

    These hold the same few dozen rows at every scale, so their size is bounded.
    """
    return F.broadcast(df)


def tag_review_year(cells: DataFrame, manifest: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Cells with the review year fixed by the release manifest; repeats are kept.

    The manifest's year wins for a listed file; an unlisted file keeps the year
    the cell carries.  ``amount_unit`` is the manifest's unit, else NULL.  With
    ``years`` only cells whose resulting year is listed are kept.
    """
    m = small_lookup(
        manifest.select(
            F.col("file_name").alias("file"),
            F.col("review_year").alias("manifest_year"),
            F.col("amount_unit"),
        ).dropDuplicates(["file"])
    )
    tagged = (
        cells.join(m, "file", "left")
        .withColumn("review_year", F.coalesce("manifest_year", "review_year").cast("int"))
        .drop("manifest_year")
    )
    if years is not None:
        tagged = tagged.where(F.col("review_year").isin([int(y) for y in years]))
    return tagged


def cells_by_year(cells: DataFrame, manifest: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Distinct cells with the review year fixed by the release manifest (see ``tag_review_year``).

    The year filter is applied before the cells are shuffled.  Equal
    (file, sheet, row, position) rows are exact copies, so one survives per key.
    """
    return (
        tag_review_year(cells, manifest, years)
        .repartition(*ROW_KEY)
        .dropDuplicates(CELL_KEY)
        .select("review_year", "file", "sheet", "row", "position", "header", "value",
                "modified_at", "amount_unit")
    )


COLUMN_KEY = ["review_year", "file", "sheet", "position"]
STRETCH = 512  # rows of a sheet that one record of ``filled_rows`` tells of, as bits of eight numbers
_WORDS = [f"w{i}" for i in range(STRETCH // 64)]


def filled_rows(cells: DataFrame) -> DataFrame:
    """Which rows of each column hold a cell: one record for every 512 rows, with the column's header.

    Works on distinct or on raw tagged cells alike (repeats are exact copies, so
    they change neither the header nor the rows). Rows are marked as bits, so
    that a task holds and shuffles a small part of its cells and no sort is needed.
    """
    bit = F.expr("shiftleft(1L, cast(row & 63 as int))")
    marked = cells.groupBy(*COLUMN_KEY, "header", F.shiftright("row", 9).alias("stretch")).agg(
        *[F.bit_or(F.when(F.shiftright("row", 6).bitwiseAND(7) == i, bit)).alias(w) for i, w in enumerate(_WORDS)])
    return marked.groupBy(*COLUMN_KEY, "stretch").agg(F.min("header").alias("header"), *[F.bit_or(w).alias(w) for w in _WORDS])


def catalog_of(filled: DataFrame) -> DataFrame:
    """The column catalog, from the output of ``filled_rows``."""
    rows = sum(F.coalesce(F.bit_count(w), F.lit(0)) for w in _WORDS)
    # Cells without a row number count as one row.
    return filled.groupBy(*COLUMN_KEY).agg(F.min("header").alias("header"), F.sum(F.greatest(rows, F.lit(1))).alias("filled_rows"))


def rows_of(filled: DataFrame) -> DataFrame:
    """The distinct (review_year, file, sheet, row) of the cells, from the output of ``filled_rows``."""
    sheet = filled.groupBy("review_year", "file", "sheet", "stretch").agg(*[F.coalesce(F.bit_or(w), F.lit(0)).alias(w) for w in _WORDS])
    words = F.array(*_WORDS)
    marked = F.filter(F.sequence(F.lit(0), F.lit(STRETCH - 1)),
                      lambda i: F.getbit(F.get(words, F.floor(i / 64).cast("int")), i % 64) == 1)
    # Cells without a row number have no mark; they leave one row without a number.
    return sheet.select("review_year", "file", "sheet", "stretch", F.explode_outer(marked).alias("offset")).select(
        "review_year", "file", "sheet", (F.col("stretch") * STRETCH + F.col("offset")).alias("row"))


def column_catalog(cells: DataFrame) -> DataFrame:
    """One row per (review_year, file, sheet, position) with its raw header and filled rows."""
    return catalog_of(filled_rows(cells))


# Reference SQL (DuckDB dialect) over the raw tables registered under their names;
# tests compare the Spark jobs above with it.
CELLS_BY_YEAR_SQL = """
SELECT DISTINCT
    CAST(COALESCE(m.review_year, c.review_year) AS INTEGER) AS review_year,
    c.file, c.sheet, c.row, c.position, c.header, c.value, c.modified_at, m.amount_unit
FROM sheet_cells c
LEFT JOIN release_manifest m ON m.file_name = c.file
"""

COLUMN_CATALOG_SQL = f"""
WITH cells AS ({CELLS_BY_YEAR_SQL})
SELECT review_year, file, sheet, position, MIN(header) AS header,
       COUNT(DISTINCT row) AS filled_rows
FROM cells GROUP BY review_year, file, sheet, position
"""
