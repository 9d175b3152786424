"""Publishing built tables and their profiles as single, named files."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kohyo.operators.reshape import COMMON_COLUMNS, TABLE_NAMES
from kohyo.plans.build import has_data

# File code and title of each table in the published layout.
RELEASE_FILES = {
    "organizations": ("1-1", "基本情報_組織情報"),
    "projects": ("1-2", "基本情報_事業概要"),
    "policies_laws": ("1-3", "基本情報_政策・施策、法令等"),
    "subsidy_terms": ("1-4", "基本情報_補助率等"),
    "related_projects": ("1-5", "基本情報_関連事業"),
    "budgets": ("2-1", "予算・執行_サマリ"),
    "budget_items": ("2-2", "予算・執行_予算種別・歳出予算項目"),
    "evaluations": ("4-1", "点検・評価"),
    "payees": ("5-1", "支出先_支出情報"),
    "expense_uses": ("5-3", "支出先_費目・使途"),
    "multi_year_contracts": ("5-4", "支出先_国庫債務負担行為等による契約"),
    "remarks": ("6-1", "その他備考"),
}
# Headers of the shared columns, in their order; table 1-1 names two of them differently.
COMMON_HEADERS = ["シート種別", "事業年度", "予算事業ID", "事業名", "府省庁の建制順", "政策所管府省庁", "府省庁", "局・庁", "部", "課", "室", "班", "係"]
ORGANIZATION_HEADERS = {"ministry_order": "建制順", "policy_ministry": "所管府省庁"}
BYTE_ORDER_MARK = "\ufeff"
TABLES_AT_A_TIME = 6


def write_named_files(df: DataFrame, out: str, fmt: str, order: Iterable[str] = (), **options) -> None:
    """Write the rows of each value of ``file_name`` into the file ``out/<file_name>``.

    Each file is streamed by one task into a staging folder next to its place.
    Spark commits one attempt of each task, so a repeated task leaves no second
    copy; then every file is moved to its name in one step, replacing an earlier
    one. A run that stops before leaves the published files as they were.
    """
    spark = df.sparkSession
    staging = os.path.join(out, f"_staging-{uuid.uuid4().hex}")
    (df.repartition("file_name").sortWithinPartitions("file_name", *order)
     .write.partitionBy("file_name").options(**options).format(fmt).save(staging))
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    fs = hadoop.Path(staging).getFileSystem(conf)
    staged = fs.makeQualified(hadoop.Path(staging))
    files = hadoop.FileContext.getFileContext(staged.toUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    for folder in fs.listStatus(staged):
        name = unquote(folder.getPath().getName().removeprefix("file_name="))
        for part in fs.listStatus(folder.getPath()) if folder.isDirectory() else []:
            if part.getPath().getName().startswith("part-"):
                files.rename(part.getPath(), hadoop.Path(staged.getParent(), name), overwrite)
    fs.delete(staged, True)


def release_table(table: DataFrame, name: str, common: DataFrame) -> DataFrame:
    """A built table in the published layout: the thirteen shared columns by their headers, then its own."""
    own = [c for c in table.columns if c not in COMMON_COLUMNS]
    headers = dict(zip(COMMON_COLUMNS, COMMON_HEADERS)) | (ORGANIZATION_HEADERS if name == "organizations" else {})
    return table.select("review_year", "project_id", *own).join(common.select(*COMMON_COLUMNS), ["review_year", "project_id"]).select(
        *[F.col(c).alias(headers[c]) for c in COMMON_COLUMNS], *own)


def export_release_files(spark: SparkSession, root: str, common: DataFrame, out: str) -> DataFrame:
    """Write the tables built under ``root`` as CSV files; ``file_name, table_name, review_year, rows``, one row per file.

    UTF-8 with a byte-order mark and a header line; NULL is an empty field. A year
    without rows of a table gets no file. A table has only one file, and so one task, for each
    year; several tables are written at a time to keep all cores at work.
    """
    def write(name: str) -> DataFrame:
        code, title = RELEASE_FILES[name]
        table = spark.read.parquet(os.path.join(root, name))
        file_name = lambda year: F.concat(F.lit(f"{code}_"), year.cast("string"), F.lit(f"_{title}.csv"))
        rows = release_table(table, name, common).withColumn("file_name", file_name(F.col("事業年度")))
        order = ["予算事業ID", *[c for c in ("budget_year", "seq", "block", "slot") if c in table.columns]]
        write_named_files(rows.withColumnRenamed("シート種別", BYTE_ORDER_MARK + "シート種別"), out, "csv", order,
                          header=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        return table.groupBy("review_year").agg(F.count("*").alias("rows")).select(
            file_name(F.col("review_year")).alias("file_name"), F.lit(name).alias("table_name"), "review_year", "rows")

    names = [name for name in TABLE_NAMES if has_data(spark, os.path.join(root, name))]
    with ThreadPoolExecutor(TABLES_AT_A_TIME) as pool:
        written = list(pool.map(inheritable_thread_target(spark)(write), names))
    empty = spark.createDataFrame([], "file_name string, table_name string, review_year int, rows bigint")
    return reduce(DataFrame.unionByName, written or [empty])


# -- profiles as JSON ------------------------------------------------------------------------

def _finite(column: str):
    c = F.col(column)
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)


def profile_documents(profile: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """One JSON document per table and review year, and ``unified_schema.json`` with all of them.

    ``columns`` gives each table's column order. Statistics depend on a column's
    type; NULL, NaN and infinite ones are written as null. The combined document
    holds as many parts as there are tables and years.
    """
    place = F.create_map(*[F.lit(x) for name, found in columns.items() for i, c in enumerate(found) for x in (f"{name}.{c}", i)])
    values = lambda **found: F.create_map(*[x for key, c in found.items() for x in (F.lit(key), c.cast("variant"))])
    base = dict(total_count=F.col("total_rows"), non_null_count=F.col("non_null"), null_count=F.col("null_count"), unique_count=F.col("distinct_count"))
    statistics = (F.when(F.col("data_type").isin("integer", "number"), values(
        **base, min=_finite("min_value"), max=_finite("max_value"), mean=_finite("mean_value"), median=_finite("median_value")))
        .when(F.col("data_type") == "string", values(
            **base, min_length=F.col("min_length"), max_length=F.col("max_length"), avg_length=_finite("mean_length")))
        .otherwise(values(**base)))
    column = F.struct(place[F.concat_ws(".", "table_name", "column_name")].alias("index"), F.col("column_name").alias("name"), "data_type",
                      (F.col("null_count") > 0).alias("nullable"), statistics.alias("statistics"), F.col("samples").alias("sample_values"))
    # Columns are put in order by their place; maps cannot be compared, so they are looked up afterwards.
    files = (profile.select("table_name", "review_year", "total_rows", column.alias("column"))
             .groupBy("table_name", "review_year").agg(F.max("total_rows").alias("row_count"), F.collect_list("column").alias("found"))
             .withColumn("columns", F.transform(F.sequence(F.lit(0), F.size("found") - 1), lambda i: F.get(F.filter("found", lambda c: c["index"] == i), F.lit(0))))
             .select(F.concat_ws("_", "table_name", "review_year").alias("file_name"), "row_count", F.size("columns").alias("column_count"), "columns"))
    text = lambda value: F.to_json(value, {"ignoreNullFields": "false"})
    whole = F.struct("file_name", "row_count", "column_count", "columns")
    single = files.select(F.concat("file_name", F.lit("_schema.json")).alias("document"), "row_count", "column_count",
                          F.transform("columns", lambda c: c["name"]).alias("column_names"),
                          F.transform("columns", lambda c: c["statistics"]["null_count"].cast("long")).alias("null_counts"), text(whole).alias("json"))
    figures = files.agg(F.count("*").alias("total_files"), F.collect_list(whole).alias("files"), F.struct(
        F.sum("row_count").alias("total_rows"), F.sum("column_count").alias("total_columns"),
        F.avg("row_count").alias("avg_rows_per_file"), F.avg("column_count").alias("avg_columns_per_file")).alias("statistics"))
    unified = figures.select(F.lit("unified_schema.json").alias("document"), F.lit(None).cast("long").alias("row_count"),
                             F.lit(None).cast("int").alias("column_count"), F.lit(None).cast("array<string>").alias("column_names"),
                             F.lit(None).cast("array<bigint>").alias("null_counts"), text(F.struct("total_files", "files", "statistics")).alias("json"))
    return single.unionByName(unified)


def write_profile_documents(documents: DataFrame, out: str) -> None:
    """Write each document as the file that it names."""
    write_named_files(documents.select(F.col("document").alias("file_name"), F.col("json").alias("value")), out, "text")
