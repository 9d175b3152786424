"""The cross-year report covers the sheets and the newer release."""

import pandas as pd
import pytest

from kohyo import jobs


def test_newest_release_is_a_year_of_the_report(spark, small_dir):
    rows = {r.review_year: r for r in jobs.historical_budget_report(spark, small_dir).collect()}
    release = pd.read_parquet(f"{small_dir}/published_budgets.parquet").drop_duplicates()
    newest = release[release.fiscal_year.str.strip() == "2024"]
    yen = pd.to_numeric(newest.initial_total.str.replace(",", ""), errors="coerce")
    assert sorted(rows) == [*range(min(rows), 2025)]
    assert rows[2024].rows == len(newest)
    assert float(rows[2024].initial_sum) == pytest.approx(yen.sum() / 1e6, rel=1e-6)
    assert float(rows[2024].largest_initial) == pytest.approx(yen.max() / 1e6, rel=1e-6)
    assert rows[2023].names_last_seen < rows[2023].rows  # many names go on in the newer release
