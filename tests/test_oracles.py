"""Jobs whose result DuckDB can state exactly, checked against their reference SQL."""

import pytest

from kohyo import jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_published_summaries_match_reference_sql(spark, request, which):
    from kohyo.operators.published import BUDGET_YEAR_SUMMARY_SQL, EXECUTION_RATE_BANDS_SQL
    data_dir = request.getfixturevalue(which)
    assert_same(jobs.budget_year_summary(spark, data_dir), data_dir, BUDGET_YEAR_SUMMARY_SQL)
    assert_same(jobs.execution_rate_bands(spark, data_dir), data_dir, EXECUTION_RATE_BANDS_SQL)
