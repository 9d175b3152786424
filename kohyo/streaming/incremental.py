"""Incremental rebuild of the review tables as workbooks arrive or are re-issued.

The cell table is read as a Structured Streaming file source.  Each
micro-batch is handled by ``foreachBatch``:

1. its cells are added to the cell store, a Parquet dataset partitioned by
   review year and batch.  A workbook may arrive in any number of data files,
   batches and runs; all its parts stay;
2. of a re-issued workbook only the cells of its latest ``modified_at`` are read
   back;
3. every review year that holds or held cells of a workbook in the batch is
   rebuilt from its own part of the store and written with dynamic partition
   overwrite, leaving other years as they are.

The stream's checkpoint records which source files were consumed.  A batch that
is run again overwrites its own part of the store and the same years, so a run
stopped at any point and restarted ends with the same tables.  All folders live
under one output root in the shared checkpoint folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kohyo.plans.build import build_review_tables, written_counts
from kohyo.session import stored
from kohyo.sources.cells import tag_review_year

def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, manifest: DataFrame,
                  make_build: Callable[[DataFrame], object]) -> list[int]:
    """Apply one micro-batch of cells; returns the review years rebuilt."""
    store_path = os.path.join(root, "cells")
    # Stored lists of workbooks are known to be small, so no cell is shuffled to be joined with them.
    stored_year = stored(tag_review_year(batch.select("file", "review_year"), manifest)
                         .groupBy("file").agg(F.max("review_year").alias("stored_year")), "arrived")
    batch.join(stored_year, "file").withColumn("batch", F.lit(batch_id)) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("stored_year", "batch").parquet(store_path)
    if batch.isEmpty():
        return []
    store = spark.read.parquet(store_path)
    workbooks = stored(store.groupBy("file", "stored_year").agg(
        F.max("modified_at").alias("modified_at"), F.max(F.col("batch") == batch_id).alias("arrived")), "workbooks")
    versions = stored(workbooks.groupBy("file").agg(F.max("modified_at").alias("modified_at")), "versions")
    arrived = workbooks.where("arrived").select("file")
    years = sorted(r[0] for r in workbooks.join(arrived, "file", "left_semi").select("stored_year").distinct().collect())
    cells = store.where(F.col("stored_year").isin(years)).join(versions, ["file", "modified_at"], "left_semi") \
        .select(*batch.columns)
    build_review_tables(make_build(tag_review_year(cells, manifest, years)), os.path.join(root, "tables"), years=years)
    return years


def run_incremental(spark: SparkSession, cells_path: str, root: str, manifest: DataFrame,
                    make_build: Callable[[DataFrame], object],
                    files_per_batch: int | None = None) -> DataFrame:
    """Consume every cell file not yet processed under ``root``; return rows per table and year.

    Files are taken oldest first; ``files_per_batch`` caps the files per micro-batch.
    """
    folder = os.path.dirname(cells_path.rstrip("/"))
    name = os.path.basename(cells_path.rstrip("/"))
    schema = spark.read.parquet(cells_path).schema
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(cells_path)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        source = reader.parquet(cells_path)
    else:
        # A single Parquet file: a one-file glob under its folder.
        source = reader.option("basePath", folder) \
            .parquet(os.path.join(folder, name[:-1] + "[" + name[-1] + "]"))
    query = (
        source.writeStream
        .foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, root, manifest, make_build))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return written_counts(spark, os.path.join(root, "tables"))
