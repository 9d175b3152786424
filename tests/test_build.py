"""Writing the twelve tables: full build, per-year rebuild and the incremental stream agree."""

import os
import tempfile
from types import SimpleNamespace

from pyspark.sql import functions as F

from kohyo import jobs
from kohyo.operators.reshape import TABLE_NAMES
from kohyo.plans.build import build_review_tables, write_table, written_counts


def counts(df):
    return {(r.table_name, r.review_year): r.rows for r in df.collect()}


def test_full_partial_and_incremental_builds_agree(spark, small_dir):
    root = tempfile.mkdtemp(prefix="kohyo-build-")
    full = counts(jobs.build_review_tables(spark, small_dir, out=os.path.join(root, "full")))
    assert full, "the build wrote nothing"

    # Every count equals the row count of the table's own query.
    for name in TABLE_NAMES:
        per_year = {r.review_year: r[1] for r in
                    jobs._table_job(name)(spark, small_dir).groupBy("review_year").count().collect()}
        assert {y: n for (t, y), n in full.items() if t == name} == per_year, name

    # Rebuilding two years in place changes nothing; other years stay.
    years = sorted({y for _, y in full})[:2]
    again = counts(jobs.build_review_tables(spark, small_dir, years=years, out=os.path.join(root, "full")))
    assert again == {k: v for k, v in full.items() if k[1] in years}
    assert counts(written_counts(spark, os.path.join(root, "full"))) == full

    # The stream, and a restart of it, end with the same tables.
    inc_root = os.path.join(root, "inc")
    assert counts(jobs.incremental_release_ingest(spark, small_dir, out=inc_root)) == full
    assert counts(jobs.incremental_release_ingest(spark, small_dir, out=inc_root)) == full


def test_writing_works_a_table_out_once(spark):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def amount(i):
        worked_out.add(1)
        return i

    path = os.path.join(tempfile.mkdtemp(prefix="kohyo-build-"), "table")
    write_table(spark.range(100).select((F.col("id") % 3 + 2020).alias("review_year"), F.col("id").alias("project_id"),
                                        amount("id").alias("amount")), path)
    assert spark.read.parquet(path).agg(F.sum("amount")).first()[0] == 4950
    assert worked_out.value == 100


def test_rebuilding_years_works_a_table_out_once_and_empties_a_year_without_rows(spark):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def amount(i):
        worked_out.add(1)
        return i

    def rebuild(first, years):
        rows = spark.range(90).select((F.col("id") % 3 + first).cast("int").alias("review_year"), amount("id").alias("amount"))
        build_review_tables(SimpleNamespace(cells=rows, table=lambda name: rows), root, tables=["remarks"], years=years)
        return counts(written_counts(spark, root, ["remarks"]))

    root = tempfile.mkdtemp(prefix="kohyo-build-")
    assert rebuild(2020, [2020, 2021, 2022]) == {("remarks", y): 30 for y in (2020, 2021, 2022)}
    assert rebuild(2021, [2020, 2021, 2022, 2023]) == {("remarks", y): 30 for y in (2021, 2022, 2023)}
    assert worked_out.value == 2 * 90
