"""Building and writing the twelve review tables.

Each table is written as its own Parquet dataset partitioned by
``review_year``.  Writes use dynamic partition overwrite, so a run restricted
to some years replaces exactly those years' folders and leaves every other
year untouched; a run stopped part way can be re-run for the missing years and
ends in the same state as one full run.  A table with no rows in a year writes
no folder for it.

The slot records and project rows that all twelve tables share are stored once
for the run, so the cells are scanned and cleaned once rather than twelve times.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kohyo.operators.reshape import TABLE_NAMES, ReviewBuild


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one table partitioned by review year, replacing only the years present in ``df``.

    CSV output starts with a byte-order mark (so spreadsheet tools read it as UTF-8)
    and writes NULL as an empty field.
    """
    out = df
    if fmt == "csv":
        first = next(c for c in df.columns if c != "review_year")
        out = df.withColumnRenamed(first, "\ufeff" + first)
    # Rebalancing splits a large year over many writing tasks and puts small years into
    # few files, by the sizes measured in the shuffle; the table is worked out only once.
    writer = out.hint("rebalance", "review_year").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("review_year")
    if fmt == "csv":
        writer.option("header", True).option("emptyValue", "") \
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
            .csv(path)
    else:
        writer.parquet(path)


def written_counts(spark: SparkSession, root: str, tables: Iterable[str] = TABLE_NAMES,
                   years: Iterable[int] | None = None) -> DataFrame:
    """(table_name, review_year, rows) of the datasets under ``root``."""
    frames = []
    for name in tables:
        path = os.path.join(root, name)
        if not has_data(spark, path):
            continue
        df = spark.read.parquet(path)
        if years is not None:
            df = df.where(F.col("review_year").isin(list(years)))
        frames.append(df.groupBy("review_year").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "review_year", "rows"))
    if not frames:
        return spark.createDataFrame([], "table_name string, review_year int, rows bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds at least one year folder (an empty table writes none)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    return any(s.getPath().getName().startswith("review_year=") for s in fs.listStatus(p))


def build_review_tables(build: ReviewBuild, root: str, fmt: str = "parquet",
                        tables: Iterable[str] = TABLE_NAMES,
                        years: Iterable[int] | None = None) -> list[str]:
    """Write every table of ``build`` under ``root/<table>``; returns the tables written.

    ``years`` names the review years being rebuilt.  A rebuilt year in which a
    table now has no rows must not keep that table's earlier rows, so its year
    folder, when one exists, is overwritten with an empty dataset.
    """
    spark = build.cells.sparkSession
    written = []
    for name in tables:
        table = build.table(name)
        path = os.path.join(root, name)
        folders = [os.path.join(path, f"review_year={year}") for year in sorted(set(years or []))]
        earlier = {folder: _files(spark, folder) for folder in folders}
        write_table(table, path, fmt)
        for folder, files in earlier.items():
            # A year with rows has new files now.
            if files and _files(spark, folder) == files:
                empty = table.where(F.lit(False)).drop("review_year")
                writer = empty.write.mode("overwrite")
                (writer.option("header", True).csv(folder) if fmt == "csv"
                 else writer.parquet(folder))
        written.append(name)
    return written


def _files(spark: SparkSession, folder: str) -> set[str]:
    """Names of the files in ``folder``; none when it does not exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {s.getPath().getName() for s in fs.listStatus(p)} if fs.exists(p) else set()
