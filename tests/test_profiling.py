"""Column matching scores and the schema-drift joins."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kohyo import jobs


@pytest.fixture(scope="module")
def aliases(spark):
    rows = [("実施方法", "実施方法ーその他"), ("実施方法", "実施方法ー交付"), ("予備費等", "予備費等(合計)")]
    return spark.createDataFrame(rows, "target_name string, source_name string")


def test_profiles_work_each_table_out_once(spark, tmp_path):
    """A made-up table stands for all twelve; samples follow project, block and slot."""
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(i):
        worked_out.add(1)
        return "common" if i % 2 else f"own {i}"

    rows = spark.range(100).select(
        F.lit(2020).alias("review_year"), (F.lit(20) - F.col("id") / 5).cast("long").alias("project_id"),
        F.expr("cast(id % 5 as int)").alias("seq"), F.lit("law").alias("kind"), F.lit(2020).alias("budget_year"),
        F.expr("if(id % 5 < 2, 'B', 'A')").alias("block"), F.expr("cast(10 - id % 5 as int)").alias("slot"), text("id").alias("text"))
    profile = jobs._profiles(SimpleNamespace(spark=spark, table=lambda name: rows), str(tmp_path))[0]
    assert worked_out.value == 12 * 100
    found = {(r.table_name, r.column_name): r for r in profile.collect()}
    payees, slots = found["payees", "text"], found["payees", "slot"]
    ordered = sorted(((20 - i / 5) // 1, "B" if i % 5 < 2 else "A", 10 - i % 5, "common" if i % 2 else f"own {i}") for i in range(100))
    assert payees.samples == list(dict.fromkeys(r[3] for r in ordered))[:5]
    assert (payees.total_rows, payees.non_null, payees.distinct_count, payees.data_type) == (100, 100, 51, "string")
    assert payees.mean_length == pytest.approx(sum(len(r[3]) for r in ordered) / 100)
    assert (slots.mean_value, slots.median_value, slots.min_value, slots.max_value) == (8, 8, 6, 10)
