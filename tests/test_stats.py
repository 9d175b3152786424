"""Exact medians against Python's."""

import random
import statistics

import pytest

from kohyo.operators.stats import exact_median


@pytest.mark.parametrize("lower", [False, True])
def test_medians_of_even_skewed_and_single_values(spark, lower):
    rng = random.Random(6)
    groups = {None: [1.0, 2.0], "one": [5.0], "ties": [3.0] * 50 + [1.0] * 49, "half": [1.0] * 10 + [9.0] * 10,
              "wide": [rng.lognormvariate(0, 5) * rng.choice((1, -1)) for _ in range(5001)], "even": [rng.randint(0, 40) / 4 for _ in range(3000)]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]], "g string, v double")
    median = statistics.median_low if lower else statistics.median
    assert {r.g: r.median for r in exact_median(df, "v", ["g"], lower).collect()} == {g: median(v) for g, v in groups.items()}
    assert exact_median(df, "v", lower=lower).first().median == median([v for values in groups.values() for v in values])
    assert exact_median(df.where("false"), "v").isEmpty()
