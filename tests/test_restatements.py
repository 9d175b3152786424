"""Restatement history and other results that only show faults beyond the smallest tables."""

import os

from pyspark.sql import functions as F

from kohyo import jobs
from kohyo.operators.analysis import keyed_budgets


def test_history_numbers_every_row_of_every_key(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    history = jobs.budget_history(spark, folder).cache()
    rows = keyed_budgets(jobs.Study(spark, folder).table("budgets")).count()
    assert history.count() == rows
    gaps = history.groupBy("ministry", "name_key").agg(F.collect_set("seq").alias("s"), F.count("*").alias("n")) \
        .where("array_sort(s) <> sequence(1, int(n))")
    assert gaps.isEmpty()


def test_audit_columns_and_complete_tables(spark, small_dir):
    audit = jobs.cleaning_audit(spark, small_dir)
    assert audit.columns[-2:] == ["changed", "fixed"]
    statuses = {r.status for r in jobs.table_gaps(spark, small_dir).collect()}
    assert statuses == {"complete"}


def test_the_register_and_the_cleaned_release_are_written(spark, small_dir, tmp_path):
    register = jobs.quality_report(spark, small_dir, out=str(tmp_path / "register"))
    assert spark.read.parquet(str(tmp_path / "register")).count() == register.count() > 0
    jobs.normalize_published_release(spark, small_dir, out=str(tmp_path / "release"))
    written = spark.read.parquet(str(tmp_path / "release"))
    assert [r[0] for r in written.select("review_year").distinct().collect()] == [2024]
