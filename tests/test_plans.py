"""Physical plans: Python only as Arrow batches, and scans that read only needed columns."""

import re

import pytest

from kohyo import jobs
from kohyo.operators.analysis import yearly_volume
from kohyo.operators.reshape import ReviewBuild
from kohyo.sources.cells import column_catalog


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.budgets, jobs.payees, jobs.term_frequencies, jobs.quality_report])
def test_no_row_at_a_time_python(spark, small_dir, job):
    assert "BatchEvalPython" not in plan_of(job(spark, small_dir))


def test_vocabulary_scan_reads_only_value_columns(spark, small_dir):
    plan = plan_of(jobs.term_frequencies(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    cell_scans = [s for s in schemas if "position" in s]
    assert cell_scans, plan
    for s in cell_scans:
        assert "header" not in s and "modified_at" not in s, s


def test_year_filter_reaches_before_the_cell_shuffle(spark, small_dir):
    plan = plan_of(jobs.cells_by_year(spark, small_dir, years=[2020]))
    # The plan text lists the root first: the year filter must sit below the shuffle.
    exchange_at = plan.find("Exchange hashpartitioning(file")
    filter_at = plan.find("review_year", plan.find("Filter", exchange_at))
    assert 0 <= exchange_at < filter_at, plan


def test_catalog_shuffles_columns_not_cells(spark):
    # Made-up sheet: three columns filled at different rates, every seventh cell twice, one column with two headers.
    rows = [(2020, "f", "s", r, p, f"h{p if p < 3 else r % 2}") for r in range(-3, 1500) for p in (1, 2, 3) if r % p == 0 for _ in range(1 + (r % 7 == 0))]
    rows.append((2020, "f", "s", None, 4, "h4"))
    catalog = column_catalog(spark.createDataFrame(rows, "review_year int, file string, sheet string, row long, position int, header string"))
    expected = {(p, min(h for *_, q, h in rows if q == p), len({r for *_, r, q, _ in rows if q == p})) for p in (1, 2, 3, 4)}
    assert {(r["position"], r["header"], r["filled_rows"]) for r in catalog.collect()} == expected
    exchanges = re.findall(r"hashpartitioning\(.*", plan_of(catalog))
    assert exchanges and not any(re.search(r"\brow#", line) for line in exchanges)


def test_yearly_volume_adds_up_the_catalog(spark):
    ids = spark.createDataFrame([(2020, "f"), (2020, "g"), (2021, "h")], "review_year int, file string")
    columns = spark.createDataFrame([(2020, 700), (2020, 50)], "review_year int, filled_rows long")
    found = yearly_volume(ids, ids.where("file = 'f'"), ids.where("file = 'h'"), columns).collect()
    assert {tuple(r) for r in found} == {(2020, 2, 1, 0, 2, 750), (2021, 1, 0, 1, 1, 0)}


def test_cell_text_is_shuffled_once(spark, small_dir, monkeypatch):
    plans, store = {}, ReviewBuild._stored

    def spy(df, *folders):
        plans[folders] = plan_of(df)
        return store(df, *folders)

    monkeypatch.setattr(ReviewBuild, "_stored", staticmethod(spy))
    jobs.projects(spark, small_dir)
    assert len(re.findall(r"hashpartitioning\([^)]*\brow#", plans["tbl",])) == 1, plans["tbl",]


def test_budget_figures_are_parsed_once(spark, small_dir):
    filters = re.findall(r"Filter .*greatest.*", plan_of(jobs.budgets(spark, small_dir)))
    assert filters and "regexp" not in " ".join(filters), filters


@pytest.mark.parametrize("job", [jobs.table_gaps, jobs.column_gap_study])
def test_gap_reports_build_only_the_compared_tables(spark, small_dir, monkeypatch, job):
    builds = []
    monkeypatch.setattr(jobs, "ReviewBuild", lambda *args, **options: builds.append(ReviewBuild(*args, **options)) or builds[-1])
    job(spark, small_dir)
    assert {r.tbl for r in builds[0].slots.select("tbl").distinct().collect()} == {"common", "budgets", "payees"}


def test_reports_do_not_work_out_a_table_again_for_each_part(spark, small_dir, monkeypatch):
    assert "regexp_extract" not in plan_of(jobs.historical_budget_report(spark, small_dir))  # amounts are parsed already
    assert "purpose" not in plan_of(jobs.cohort_budget(spark, small_dir))  # keywords are looked up already
    built, budgets = [], ReviewBuild.budgets
    monkeypatch.setattr(ReviewBuild, "budgets", lambda self: built.append(1) or budgets(self))
    jobs.quality_report(spark, small_dir)
    assert built == [1]
