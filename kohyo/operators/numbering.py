"""Gap-free numbering that scales when one group holds most of the rows.

``row_number()`` over a window partitioned by the group puts a whole group in
one task.  Here the rows are range-partitioned on (group, order) instead, so a
large group is split across many tasks; each task numbers its slice locally and
a small table of per-slice counts supplies the offsets.  The sliced rows are
checkpointed first: range boundaries are sampled, so planning them twice would
give the rows and the counts different slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kohyo.session import shared_dir
from kohyo.sources.cells import small_lookup

_SLICE_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def dense_number(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str,
                 num_slices: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``group`` following ``order``.

    ``group + order`` must identify rows uniquely for the result to be
    deterministic; other columns are carried along.
    """
    keys = [*group, *order]
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id()
                    - F.shiftleft(F.col("_slice").cast("long"), _SLICE_BITS))
    )
    shared_dir(spark)
    sliced = sliced.checkpoint()
    # One row per (slice, group): slices + groups rows, broadcast only when that is small.
    counts = sliced.groupBy("_slice", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (
        sliced.join(small_lookup(offsets.select("_slice", *group, "_offset", "_first")),
                    ["_slice", *group], "inner")
        .withColumn(out, F.col("_offset") + F.col("_local") - F.col("_first") + 1)
        .drop("_slice", "_local", "_offset", "_first")
    )
