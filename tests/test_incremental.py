"""The incremental stream: a re-issued workbook replaces its cells, and restarts lose nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from kohyo import jobs

REISSUED = "disclosure_2014_000.xlsx"
OTHER_TABLES = ["release_manifest", "ministries", "ministry_aliases", "spelling_repairs",
                "column_aliases", "published_budgets", "published_payees"]


def batch_folder(spark, base, cells_frames):
    """A batch folder sharing ``base``'s lookups, with the given cell files (oldest first)."""
    d = tempfile.mkdtemp(prefix="kohyo-batch-")
    for t in OTHER_TABLES:
        os.symlink(os.path.join(base, f"{t}.parquet"), os.path.join(d, f"{t}.parquet"))
    cells_dir = os.path.join(d, "sheet_cells.parquet")
    os.makedirs(cells_dir)
    add_cells(cells_frames, cells_dir, start=0)
    return d, cells_dir


def add_cells(frames, cells_dir, start):
    for i, df in enumerate(frames, start):
        tmp = tempfile.mkdtemp(prefix="kohyo-part-")
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(tmp, "p"))
        part = next(f for f in os.listdir(os.path.join(tmp, "p")) if f.endswith(".parquet"))
        target = os.path.join(cells_dir, f"delivery-{i:03d}.parquet")
        os.rename(os.path.join(tmp, "p", part), target)
        os.utime(target, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))


def counts(df):
    return {(r.table_name, r.review_year): r.rows for r in df.collect()}


def test_reissued_file_replaces_earlier_cells_and_restart_is_exact(spark, small_dir):
    cells = spark.read.parquet(os.path.join(small_dir, "sheet_cells.parquet"))
    old = cells.where(F.col("file") == REISSUED)
    # A re-issue made up for the test: only the first data row of each sheet, stamped later.
    new = old.where(F.col("row") <= 1).withColumn(
        "modified_at", F.col("modified_at") + F.expr("INTERVAL 400 DAYS"))
    final = cells.where(F.col("file") != REISSUED).unionByName(new)

    expected_dir, _ = batch_folder(spark, small_dir, [final])
    expected = counts(jobs.build_review_tables(spark, expected_dir))

    stream_dir, cells_dir = batch_folder(spark, small_dir, [cells])
    out = tempfile.mkdtemp(prefix="kohyo-inc-")
    first = counts(jobs.incremental_release_ingest(spark, stream_dir, out=out, files_per_batch=1))
    assert first == counts(jobs.build_review_tables(spark, small_dir))

    add_cells([new], cells_dir, start=1)
    again = counts(jobs.incremental_release_ingest(spark, stream_dir, out=out, files_per_batch=1))
    assert again == expected
    assert again != first


def test_a_workbook_split_over_files_and_runs_loses_no_cell(spark, small_dir):
    cells = spark.read.parquet(os.path.join(small_dir, "sheet_cells.parquet"))
    stream_dir, cells_dir = batch_folder(spark, small_dir, [cells.where("row % 2 = 0"), cells.where("row % 4 = 1")])
    out = tempfile.mkdtemp(prefix="kohyo-inc-")
    jobs.incremental_release_ingest(spark, stream_dir, out=out, files_per_batch=1)
    add_cells([cells.where("row % 4 = 3")], cells_dir, start=2)
    built = counts(jobs.incremental_release_ingest(spark, stream_dir, out=out, files_per_batch=1))
    assert built == counts(jobs.build_review_tables(spark, small_dir))
