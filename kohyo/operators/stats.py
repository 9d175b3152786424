"""Exact order statistics by distributed selection.

Spark's exact ``median`` and ``percentile`` aggregates buffer every distinct value
of a group in one task. Here values are counted in buckets, and only the bucket
that holds the middle rank is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRIDE = 14
BUCKETS = STRIDE ** 2  # per group; each holds about as many distinct values as the others


def exact_median(df: DataFrame, value: str, group: Sequence[str] = (), lower: bool = False,
                 out: str = "median", count: str | None = None) -> DataFrame:
    """Median of non-NULL ``value`` per ``group`` (one row per group with values).

    Even counts give the mean of the two middle values, or the lower middle
    value with ``lower=True``. ``count`` names a column that says how many times
    a row's value counts (default: once).
    """
    keys = list(group) or ["_all"]
    v = df.where(F.col(value).isNotNull()).select(
        *(group or [F.lit(1).alias("_all")]), F.col(value).cast("double").alias("_v"),
        (F.lit(1) if count is None else F.col(count)).alias("_n"))
    # Equal values are merged before the shuffle, so a constant column is a single row.
    counted = v.groupBy(*keys, "_v").agg(F.sum("_n").alias("_n"))
    # Approximate quantiles only say where buckets end; the counts and the result are exact.
    edges = counted.groupBy(*keys).agg(F.percentile_approx(
        "_v", [i / BUCKETS for i in range(1, BUCKETS)], F.lit(10 * BUCKETS)).alias("_edges"))
    # Keys are renamed on one side and compared NULL-safe, so that a NULL group has its median too.
    renamed = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    below = lambda found: F.size(F.filter(found, lambda edge: edge < F.col("_v")))
    # A value is compared with every 14th edge first, then with the edges of that stretch only.
    marks = F.transform(F.sequence(F.lit(STRIDE), F.lit(BUCKETS - STRIDE), F.lit(STRIDE)), lambda i: F.element_at("_edges", i))
    placed = counted.join(edges.select(*renamed, "_edges", marks.alias("_marks")), same) \
        .withColumn("_passed", below("_marks") * STRIDE) \
        .select(*keys, "_v", "_n", (F.col("_passed") + below(F.slice("_edges", F.col("_passed") + 1, F.lit(STRIDE)))).alias("_bucket"))
    whole = Window.partitionBy(*keys)  # over buckets, then over the values of a bucket or two
    ranked = lambda rows, order: rows.withColumn("_last", F.sum("_n").over(whole.orderBy(order)))
    buckets = ranked(placed.groupBy(*keys, "_bucket").agg(F.sum("_n").alias("_n")), "_bucket").withColumn("_all_n", F.sum("_n").over(whole))
    lo = F.floor((F.col("_all_n") + 1) / 2)
    hi = lo if lower else F.floor(F.col("_all_n") / 2) + 1
    middle = (buckets.where((F.col("_last") >= lo) & (F.col("_last") - F.col("_n") < hi))
              .select(*renamed, F.col("_bucket").alias("_b"), "_all_n",
                      (F.col("_last") - F.col("_n")).alias("_before")))
    near = placed.join(middle, [*same, F.col("_bucket") == F.col("_b")])
    found = ranked(near, "_v").withColumn("_last", F.col("_last") + F.min("_before").over(whole))
    holds = lambda rank: (F.col("_last") >= rank) & (F.col("_last") - F.col("_n") < rank)
    result = found.groupBy(*keys).agg(((F.max(F.when(holds(lo), F.col("_v"))) + F.max(F.when(holds(hi), F.col("_v")))) / 2).alias(out))
    return result.drop("_all") if not group else result


def with_constants(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast, constant key)."""
    return (df.withColumn("_k", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_k", F.lit(1))), "_k", "left")
            .drop("_k"))
