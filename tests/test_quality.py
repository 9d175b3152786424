"""Each quality rule fires on a hand-built row exactly above its threshold, never on it."""

from decimal import Decimal

from kohyo.operators.quality import row_issues

SCHEMA = ("review_year int, project_id bigint, project_name string, ministry string, budget_year int, "
          "initial decimal(28,6), executed decimal(28,6)")


def test_row_rules(spark):
    rows = [
        (2020, 1, "a", "m", 2020, Decimal("100"), Decimal("150")),      # exactly 1.5x: no issue
        (2020, 2, "b", "m", 2020, Decimal("100"), Decimal("150.01")),   # over-execution
        (2020, 3, "c", "m", 2022, Decimal("1000000"), None),            # on both thresholds
        (2020, 4, "d", "m", 2023, Decimal("1000000.5"), None),          # huge and future year
        (2020, 5, None, "", 2020, None, None),                          # missing name and ministry
        (2020, 6, "e", "m", 2020, Decimal("0"), Decimal("5")),          # zero initial: no ratio, no error
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.project_id, r.rule, r.severity) for r in row_issues(df).collect())
    assert got == [
        (2, "over_execution", "LOW"), (4, "future_year", "MEDIUM"), (4, "huge_budget", None),
        (5, "missing_ministry", "HIGH"), (5, "missing_name", "HIGH"),
    ]


def test_first_per_project_and_conform_schema(spark):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    from kohyo.operators.analysis import conform_schema, first_per_project

    rows = [(2020, 1, 1, None, "b"), (2020, 1, 2, "x", "c"), (2020, 2, 1, "y", None)]
    df = spark.createDataFrame(rows, "review_year int, project_id bigint, seq int, a string, b string")
    first = {(r.project_id, r.a, r.b) for r in first_per_project(df, ["seq"]).collect()}
    assert first == {(1, None, "b"), (2, "y", None)}
    skip = {(r.project_id, r.a, r.b) for r in first_per_project(df, ["seq"], skip_nulls=True).collect()}
    assert skip == {(1, "x", "b"), (2, "y", None)}
    schema = StructType([StructField("b", StringType()), StructField("missing", IntegerType()),
                         StructField("seq", StringType())])
    out = conform_schema(df, schema)
    assert out.schema == schema
    assert out.where("missing is not null").count() == 0
