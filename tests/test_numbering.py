"""Gap-free numbering on range partitions equals a plain row_number, also with one hot group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from kohyo.operators.numbering import dense_number
from kohyo.operators.stats import exact_median
from kohyo.operators.stats import exact_median


def test_dense_number_equals_row_number_with_a_hot_group(spark):
    # One group holds most rows (a consolidated workbook); others are small.
    rows = [(2023, f"big.xlsx", i) for i in range(3000)] + \
           [(y, f"f{y}.xlsx", i) for y in range(2014, 2023) for i in range(37)]
    df = spark.createDataFrame(rows, "review_year int, file string, row bigint")
    got = dense_number(df, ["review_year"], ["file", "row"], "n", num_slices=16)
    w = Window.partitionBy("review_year").orderBy("file", "row")
    want = df.withColumn("n", F.row_number().over(w))
    assert sorted(got.collect()) == sorted(want.collect())


def test_exact_median_even_odd_and_lower(spark):
    rows = [("a", float(v)) for v in [5, 1, 3]] + [("b", float(v)) for v in [4, 1, 3, 2]] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    mean_mid = {r.g: r.median for r in exact_median(df, "v", ["g"]).collect()}
    lower = {r.g: r.median for r in exact_median(df, "v", ["g"], lower=True).collect()}
    assert mean_mid == {"a": 3.0, "b": 2.5}
    assert lower == {"a": 3.0, "b": 2.0}


def test_rows_with_other_columns_keep_their_numbers(spark):
    df = spark.range(120_000).select((F.col("id") % 7).alias("g"), F.xxhash64("id").alias("o"),
                                     F.concat(F.lit("payload "), F.col("id").cast("string")).alias("other"))
    got = dense_number(df, ["g"], ["o"], "n", num_slices=16)
    expected = df.withColumn("m", F.row_number().over(Window.partitionBy("g").orderBy("o")))
    both = got.join(expected.select("o", "m"), "o")
    assert both.count() == 120_000
    assert both.where("n <> m").isEmpty()


def test_medians_of_constant_and_even_groups(spark):
    rows = [("a", 1.0)] * 50 + [("b", float(v)) for v in (4, 1, 3, 2)] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    assert {r.g: r.median for r in exact_median(df, "v", ["g"]).collect()} == {"a": 1.0, "b": 2.5}
    assert exact_median(df.where("g = 'b'"), "v", lower=True).first()[0] == 2.0
