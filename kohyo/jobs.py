"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a batch folder with the input tables (see ``kohyo.sources.tables``).
Each job reads the cells and lookups, builds what it needs lazily and returns
the plan; nothing is collected.  Parameters that analysts change (years,
keywords, n) are keyword arguments with the defaults used in the yearly reports.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kohyo.functions.text import clean_column, collect_repairs
from kohyo.operators import analysis as A
from kohyo.operators import cleaning as C
from kohyo.operators import published as P
from kohyo.operators import overlaps as O
from kohyo.operators import profiling as R
from kohyo.operators import quality as Q
from kohyo.operators import releases as L
from kohyo.operators import search as S
from kohyo.operators import vocabulary as V
from kohyo.plans import build as B
from kohyo.plans import publish as W
from kohyo.operators.reshape import BUDGET_MEASURES, ReviewBuild, resolve_ministry
from kohyo.sources.cells import cells_by_year as _cells_by_year
from kohyo.sources.cells import tag_review_year
from kohyo.sources.cells import column_catalog as _column_catalog
from kohyo.operators.stats import with_constants
from kohyo.session import fresh_output_dir, stored
from kohyo.streaming import incremental as I
from kohyo.sources.tables import Batch


class Study:
    """Inputs and the lazily built review tables of one batch folder.

    ``tables`` names the review tables that will be used, when these are known.
    """

    def __init__(self, spark: SparkSession, data_dir: str, years: Sequence[int] | None = None,
                 tables: Sequence[str] | None = None):
        self.spark = spark
        self.batch = Batch(spark, data_dir)
        self.years = years
        self.tables = tables

    @cached_property
    def repairs(self) -> list[tuple[str, str]]:
        return collect_repairs(self.batch.spelling_repairs)

    @cached_property
    def tagged(self) -> DataFrame:
        return tag_review_year(self.batch.cells, self.batch.manifest, self.years)

    @cached_property
    def cells(self) -> DataFrame:
        return _cells_by_year(self.batch.cells, self.batch.manifest, self.years)

    @cached_property
    def build(self) -> ReviewBuild:
        return ReviewBuild(self.cells, self.repairs, self.batch.ministries,
                           self.batch.ministry_aliases, tagged=self.tagged, tables=self.tables)

    def table(self, name: str) -> DataFrame:
        return self.build.table(name)

    @cached_property
    def current(self) -> DataFrame:
        return A.current_budgets(self.table("budgets"))

    @cached_property
    def published(self) -> DataFrame:
        return P.normalize_published_budgets(self.batch.published_budgets, self.repairs)

    def present_years(self) -> DataFrame:
        return self.build.ids.select("review_year").distinct()

    def latest_year(self) -> int:
        return int(self.build.ids.agg(F.max("review_year")).first()[0])

    def present_year_list(self) -> list[int]:
        return sorted(int(r[0]) for r in self.present_years().collect())


# -- cells and cleaning --------------------------------------------------------------------

def cells_by_year(spark, data_dir, years=None):
    """Distinct cells with the review year fixed by the release manifest (optionally only ``years``)."""
    return Study(spark, data_dir, years).cells


def column_catalog(spark, data_dir):
    """One row per sheet column: year, file, sheet, position, raw header and filled rows."""
    s = Study(spark, data_dir)
    return _column_catalog(s.tagged).select("review_year", "file", "sheet", "position", "header",
                                           "filled_rows")


def normalize_cells(spark, data_dir):
    """Every header and value cleaned with the full chain (Unicode, era years, repairs, dashes, spaces)."""
    s = Study(spark, data_dir)
    return C.normalize_cells(s.cells, s.repairs)


def fold_unicode(spark, data_dir):
    """Cell values with circled numbers as digits and Unicode NFKC applied."""
    return C.fold_unicode(Batch(spark, data_dir).cells)


def convert_era_years(spark, data_dir):
    """Cell values folded, with Japanese era years and ranges rewritten as Gregorian years."""
    return C.convert_era_years(Batch(spark, data_dir).cells)


def repair_spellings(spark, data_dir):
    """Cell values with the spelling-repair dictionary applied, and whether they changed."""
    s = Study(spark, data_dir)
    return C.repair_spellings(s.batch.cells, s.repairs)


def unify_dashes_spaces(spark, data_dir):
    """Cell values with every dash variant as '-' and whitespace runs collapsed."""
    return C.unify_dashes_spaces(Batch(spark, data_dir).cells)


def coerce_amounts(spark, data_dir):
    """Each cell parsed leniently as a number and as a year (NULL when it is neither)."""
    return C.coerce_amounts(Batch(spark, data_dir).cells)


# -- routing, ids and the twelve tables ------------------------------------------------------

def route_sheets(spark, data_dir):
    """Each sheet labelled review, segment or unknown, with its source row count."""
    return Study(spark, data_dir).build.routes


def project_ids(spark, data_dir):
    """Gap-free project IDs per review year over the review sheets' rows."""
    return Study(spark, data_dir).build.ids


def common_columns(spark, data_dir):
    """The shared leading columns of every review table (name, ministry, organisation units)."""
    return Study(spark, data_dir, tables=[]).build.common_columns()


def resolve_ministry_names(spark, data_dir):
    """Each cleaned ministry spelling with its canonical name, order and project count."""
    s = Study(spark, data_dir)
    raw = s.build.common.where(F.col("raw_ministry").isNotNull()) \
        .groupBy("raw_ministry").agg(F.count(F.lit(1)).alias("projects"))
    return resolve_ministry(raw, s.batch.ministry_aliases, s.batch.ministries).select(
        "raw_ministry", "ministry", "ministry_order", "projects")


def _table_job(name: str):
    def job(spark, data_dir):
        return Study(spark, data_dir, tables=[name]).table(name)
    job.__name__ = name
    job.__doc__ = f"The {name} review table, built from the cells."
    return job


organizations = _table_job("organizations")
projects = _table_job("projects")
policies_laws = _table_job("policies_laws")
subsidy_terms = _table_job("subsidy_terms")
related_projects = _table_job("related_projects")
budgets = _table_job("budgets")
budget_items = _table_job("budget_items")
evaluations = _table_job("evaluations")
payees = _table_job("payees")
expense_uses = _table_job("expense_uses")
multi_year_contracts = _table_job("multi_year_contracts")
remarks = _table_job("remarks")


# -- published release ---------------------------------------------------------------------

# Review year under which the newer, already relational release is filed.
PUBLISHED_REVIEW_YEAR = 2024


def normalize_published_release(spark, data_dir, out=None):
    """The newer release's budgets cleaned, renamed and converted to million yen.

    Written as the table of review year 2024, under ``out`` or a new shared folder.
    """
    root = out or fresh_output_dir(spark, "published")
    B.write_table(Study(spark, data_dir).published.withColumn("review_year", F.lit(PUBLISHED_REVIEW_YEAR)), root)
    return spark.read.parquet(root).drop("review_year")


def budget_year_summary(spark, data_dir):
    """Per budget year of the newer release: projects, sums and executed over total."""
    return P.budget_year_summary(Study(spark, data_dir).published)


def execution_rate_bands(spark, data_dir):
    """Execution rates of the newer release in six left-closed bands, with mean and median."""
    return P.execution_rate_bands(Study(spark, data_dir).published)


def payee_statistics(spark, data_dir):
    """One row of statistics over the newer release's distinct, cleaned payee rows."""
    s = Study(spark, data_dir)
    return P.payee_statistics(P.normalize_published_payees(s.batch.published_payees, s.repairs))


def canonical_project_names(spark, data_dir, rewrites=()):
    """Each project name with the keys that link it across years."""
    s = Study(spark, data_dir, tables=["projects"])
    names = s.table("projects").select("project_name").unionByName(s.published.select("project_name"))
    return A.canonical_project_names(names, rewrites)


def union_releases(spark, data_dir):
    """Budgets of the sheets and of the newer release stacked, columns aligned by name."""
    s = Study(spark, data_dir, tables=["budgets"])
    sheet = s.table("budgets").select(
        F.lit("sheet").alias("source"), "review_year", "project_id",
        F.lit(None).cast("string").alias("source_id"), "project_name", "ministry", "budget_year",
        "initial", "executed")
    pub = s.published.select(
        F.lit("published").alias("source"), F.lit(2024).alias("review_year"),
        F.lit(None).cast("long").alias("project_id"), F.col("project_id").alias("source_id"),
        "project_name", "ministry", "budget_year", "initial", "executed")
    return sheet.unionByName(pub)


def harmonize_units(spark, data_dir):
    """Amounts of every release in million yen, by declared unit or by magnitude."""
    s = Study(spark, data_dir, tables=["budgets"])
    sheet = s.table("budgets").select("review_year", "budget_year", "project_name", "initial", "executed")
    raw = P.normalize_published_budgets(s.batch.published_budgets, s.repairs, unit="million_yen") \
        .select(F.lit(2024).alias("review_year"), "budget_year", "project_name", "initial", "executed")
    stacked = sheet.unionByName(raw)
    units = s.batch.manifest.groupBy("review_year").agg(F.max("amount_unit").alias("unit"))
    peaks = stacked.groupBy("review_year").agg(F.max("initial").alias("peak"))
    factor = F.when(F.col("unit") == "yen", F.lit(1_000_000)) \
        .when(F.col("unit").isNull() & (F.col("peak") > 1_000_000), F.lit(1_000_000)) \
        .otherwise(F.lit(1)).cast("long")
    f = peaks.join(units, "review_year", "left").select("review_year", factor.alias("unit_factor"))
    return stacked.join(F.broadcast(f), "review_year").select(
        "review_year", "budget_year", "project_name",
        (F.col("initial") / F.col("unit_factor")).cast("decimal(28,6)").alias("initial"),
        (F.col("executed") / F.col("unit_factor")).cast("decimal(28,6)").alias("executed"),
        "unit_factor")


# -- all releases ----------------------------------------------------------------------------

def _budgets_of_all_releases(s: Study) -> DataFrame:
    return L.budgets_of_all_releases(s.table("budgets"), s.published, PUBLISHED_REVIEW_YEAR,
                                     s.batch.ministry_aliases, s.batch.ministries)


def _payments_of_all_releases(s: Study) -> DataFrame:
    return L.payments_of_all_releases(s.table("payees"), P.normalize_published_payees(s.batch.published_payees, s.repairs),
                                      PUBLISHED_REVIEW_YEAR)


def budget_time_series(spark, data_dir):
    """One budget series per project: for every budget year the figures of the latest review that reports it."""
    return L.budget_time_series(_budgets_of_all_releases(Study(spark, data_dir, tables=["budgets"])))


def renamed_projects(spark, data_dir):
    """Each project that ends between two reviews, with the most similar new name of its ministry."""
    return L.renamed_projects(_budgets_of_all_releases(Study(spark, data_dir, tables=["budgets"])))


def project_successors(spark, data_dir):
    """Where each project of each review year leads, through continuations and renames."""
    releases = _budgets_of_all_releases(Study(spark, data_dir, tables=["budgets"]))
    return L.project_successors(releases, stored(L.renamed_projects(releases), "renamed"))


def payee_register(spark, data_dir):
    """What every payee received per review year, a payee being known by its corporate number or else by name."""
    return L.payee_register(_payments_of_all_releases(Study(spark, data_dir, tables=["payees"])))


def single_bid_report(spark, data_dir):
    """Per ministry and review year, how many contracts drew only one bidder, with amounts and award rates."""
    s = Study(spark, data_dir, tables=["payees"])
    return L.single_bid_report(L.payment_ministries(_payments_of_all_releases(s), s.build.common,
                                                    s.batch.ministry_aliases, s.batch.ministries))


def payee_concentration(spark, data_dir):
    """Per ministry and review year, how far its spending depends on few payees."""
    s = Study(spark, data_dir, tables=["payees"])
    payments = _payments_of_all_releases(s)
    return L.payee_concentration(payments, L.payment_ministries(payments, s.build.common, s.batch.ministry_aliases, s.batch.ministries))


def review_outcomes(spark, data_dir):
    """What followed each review verdict: projects still there in the next review, and how their budgets changed."""
    s = Study(spark, data_dir, tables=["budgets", "evaluations"])
    return L.review_outcomes(s.table("evaluations"), s.build.common, _budgets_of_all_releases(s))


def overlapping_projects(spark, data_dir):
    """Projects whose purpose largely repeats that of another ministry's project in the same review."""
    return O.overlapping_projects(Study(spark, data_dir, tables=["projects"]).table("projects"))


# -- filters, joins and summaries ------------------------------------------------------------

def current_budgets(spark, data_dir):
    """Budget rows whose budget year is the review year (no restatements)."""
    return Study(spark, data_dir, tables=["budgets"]).current


def keyword_cohort(spark, data_dir, keywords=A.DEFAULT_KEYWORDS):
    """Projects whose name or purpose contains a keyword, with the keyword matched."""
    return A.keyword_cohort(Study(spark, data_dir, tables=["projects"]).table("projects"), keywords)


def flag_recurring(spark, data_dir, patterns=A.RECURRING_PATTERNS, marked=A.RECURRING_MARKED):
    """Each project flagged when its canonical name marks a standing programme."""
    return A.flag_recurring(Study(spark, data_dir, tables=["projects"]).table("projects"), patterns, marked)


def enrich_budgets(spark, data_dir):
    """Current budgets with the project's name, ministry and source workbook attached."""
    s = Study(spark, data_dir, tables=["budgets", "projects"])
    return A.enrich_budgets(s.current, s.table("projects"), s.build.ids)


def cohort_budget(spark, data_dir, keywords=A.DEFAULT_KEYWORDS, years=None):
    """Per review year: cohort projects and their summed current initial budget."""
    s = Study(spark, data_dir, tables=["budgets", "projects"])
    cohort = stored(A.keyword_cohort(s.table("projects"), keywords), "cohort")  # counted and joined
    ys = A.years_frame(spark, years) if years is not None else s.present_years()
    return A.cohort_budget(cohort, s.current, ys)


def year_over_year(spark, data_dir, keywords=A.DEFAULT_KEYWORDS, years=None):
    """Percent change of the cohort's yearly initial budget from the previous year."""
    return A.year_over_year(cohort_budget(spark, data_dir, keywords, years))


def ministry_budget(spark, data_dir, year=None):
    """Distinct projects and initial budget per ministry for one review year (default: latest)."""
    s = Study(spark, data_dir, tables=["budgets", "organizations", "projects"])
    y = year if year is not None else s.latest_year()
    return A.ministry_budget(s.table("projects"), s.table("organizations"), s.table("budgets"), y)


def execution_by_verdict(spark, data_dir, year=None):
    """Rows and mean execution rate per review-team verdict for one review year."""
    s = Study(spark, data_dir, tables=["budgets", "evaluations"])
    y = year if year is not None else s.latest_year()
    return A.execution_by_verdict(s.table("evaluations"), s.current, y)


def yearly_volume(spark, data_dir):
    """Per review year: projects, budget rows, payee rows, workbooks and cells."""
    s = Study(spark, data_dir, tables=["budgets", "payees"])
    return A.yearly_volume(s.build.ids, s.table("budgets"), s.table("payees"), s.build.headers)


def yearly_budget_summary(spark, data_dir):
    """Per review year: current budget totals, execution percent and extremes."""
    s = Study(spark, data_dir, tables=["budgets"])
    return A.yearly_budget_summary(s.current, s.present_years())


def yearly_spending_summary(spark, data_dir):
    """Per review year: payee rows, total, mean, maximum and smallest positive amount."""
    return A.yearly_spending_summary(Study(spark, data_dir, tables=["payees"]).table("payees"))


def measure_totals(spark, data_dir):
    """Per year and amount measure: total, positive-value statistics and unit-suspicion flags."""
    s = Study(spark, data_dir, tables=["budgets", "payees"])
    return A.measure_totals(s.table("budgets"), s.table("payees"), BUDGET_MEASURES)


def multi_year_averages(spark, data_dir):
    """Unweighted multi-year means of the yearly budget and spending summaries."""
    s = Study(spark, data_dir, tables=["budgets", "payees"])
    return A.multi_year_averages(A.yearly_budget_summary(s.current, s.present_years()),
                                 A.yearly_spending_summary(s.table("payees")))


def budget_matrix(spark, data_dir, years=None):
    """Project name by review year matrix of summed current initial budget."""
    s = Study(spark, data_dir, tables=["budgets"])
    ys = years if years is not None else s.present_year_list()
    return A.budget_matrix(s.current, ys)


def project_lifespans(spark, data_dir):
    """Per project name: distinct review years, first and last year, persistence flags."""
    return A.project_lifespans(Study(spark, data_dir, tables=["projects"]).table("projects"))


def persistent_by_ministry(spark, data_dir):
    """Per ministry, the project names present in every review year (or all but one)."""
    p = Study(spark, data_dir, tables=["projects"]).table("projects")
    return A.persistent_by_ministry(p, A.persistent_names(A.project_lifespans(p)))


def latest_attributes(spark, data_dir):
    """Per project name, its latest known start year and ministry."""
    return A.latest_attributes(Study(spark, data_dir, tables=["projects"]).table("projects"))


def decade_statistics(spark, data_dir, year=None):
    """Persistent projects by start decade with statistics of their budget in one year."""
    s = Study(spark, data_dir, tables=["budgets", "projects"])
    p = s.table("projects")
    y = year if year is not None else s.latest_year()
    return A.decade_statistics(A.persistent_names(A.project_lifespans(p)), A.latest_attributes(p),
                               s.current, y)


# Base year of the cross-year change study and the first year of its default window.
BASELINE_YEAR = 2019


def _baseline(s: Study, base, years) -> DataFrame:
    b = base if base is not None else BASELINE_YEAR
    ys = years if years is not None else [y for y in s.present_year_list() if y >= b]
    return A.baseline_change(s.current, b, ys)


def baseline_change(spark, data_dir, base=None, years=None):
    """Per every-year name, the change of current initial budget against a base year."""
    return _baseline(Study(spark, data_dir, tables=["budgets"]), base, years)


def change_summary(spark, data_dir, base=None, years=None):
    """Counts of names up, down or flat against the base year, with mean and median percent."""
    return A.change_summary(_baseline(Study(spark, data_dir, tables=["budgets"]), base, years))


def largest_movers(spark, data_dir, base=None, years=None):
    """The largest risers and fallers of the base-year change analysis."""
    return A.largest_movers(_baseline(Study(spark, data_dir, tables=["budgets"]), base, years))


def cohort_roster(spark, data_dir, keywords=A.DEFAULT_KEYWORDS, year=None):
    """Per cohort name: first and last year, years present, first ministry and budget in a year."""
    s = Study(spark, data_dir, tables=["budgets", "projects"])
    p = s.table("projects")
    y = year if year is not None else s.latest_year()
    return A.cohort_roster(A.keyword_cohort(p, keywords), p, s.current, y)


def cohort_leaders(spark, data_dir, keywords=A.DEFAULT_KEYWORDS, year=None, n=5):
    """A cohort's largest projects in a year, with their current budget in every year."""
    s = Study(spark, data_dir, tables=["budgets", "projects"])
    p = s.table("projects")
    y = year if year is not None else s.latest_year()
    roster = A.cohort_roster(A.keyword_cohort(p, keywords), p, s.current, y)
    return A.cohort_leaders(roster, s.current, n)


def budget_history(spark, data_dir, keys=None):
    """Every restatement of each (ministry, name) key's budget, numbered in time order."""
    return A.budget_history(Study(spark, data_dir, tables=["budgets"]).table("budgets"), keys)


def budget_history_keys(spark, data_dir):
    """Every restatement of the budgets of the projects listed in ``tracked_projects``.

    Listed ministries and names are cleaned and resolved like those of the
    sheets; a project listed several times counts once.
    """
    s = Study(spark, data_dir, tables=["budgets"])
    listed = s.batch.tracked_projects.select(
        clean_column(F.col("ministry"), s.repairs).alias("raw_ministry"),
        A.name_key(clean_column(F.col("project_name"), s.repairs)).alias("name_key"))
    keys = resolve_ministry(listed, s.batch.ministry_aliases, s.batch.ministries)
    return A.budget_history(s.table("budgets"), keys.select("ministry", "name_key").distinct())


def budget_jumps(spark, data_dir):
    """Adjacent restated initial budgets of one key that jump more than tenfold."""
    return A.budget_jumps(A.budget_history(Study(spark, data_dir, tables=["budgets"]).table("budgets"))).drop("review_year")


def project_continuity(spark, data_dir):
    """For adjacent review years: (ministry, name) keys continued, new and ended."""
    return A.project_continuity(Study(spark, data_dir, tables=["budgets"]).table("budgets"))


def present_every_year(spark, data_dir):
    """The (ministry, name) keys found in every loaded review year."""
    return A.present_every_year(Study(spark, data_dir, tables=["budgets"]).table("budgets"))


def budget_continuity_report(spark, data_dir):
    """Continuity of keys per pair of years, with the budget jumps landing in the later year."""
    b = Study(spark, data_dir, tables=["budgets"]).table("budgets")
    cont = A.project_continuity(b)
    jumps = A.budget_jumps(A.budget_history(b)).groupBy("review_year").agg(
        F.count_if(F.col("severity") == "HIGH").alias("high_jumps"),
        F.count_if(F.col("severity") == "MEDIUM").alias("medium_jumps"))
    return cont.join(jumps, "review_year", "left").select(
        "prev_year", "review_year", "continued", "new_keys", "ended", "continued_pct",
        F.coalesce("high_jumps", F.lit(0)).alias("high_jumps"),
        F.coalesce("medium_jumps", F.lit(0)).alias("medium_jumps"))


def top_payees_per_project(spark, data_dir, n=10):
    """Each project's largest payees by amount, ranked."""
    return A.top_payees_per_project(Study(spark, data_dir, tables=["payees"]).table("payees"), n)


def largest_projects(spark, data_dir, n=20, exclude_recurring=False):
    """The largest current budgets per review year, optionally without standing programmes."""
    s = Study(spark, data_dir, tables=["budgets", "projects"])
    exclude = None
    if exclude_recurring:
        exclude = A.flag_recurring(s.table("projects")).where("recurring")
    return A.largest_projects(s.current, n, exclude)


def top_payees(spark, data_dir, n=20):
    """Payees with the largest total amount over all years, with row counts."""
    return A.top_payees(Study(spark, data_dir, tables=["payees"]).table("payees"), n)


def category_shares(spark, data_dir, table="projects", column="ministry", n=None):
    """Rows and percent share per value of one column of a built table, per review year."""
    return A.category_shares(Study(spark, data_dir).table(table), column, n)


def project_dossier(spark, data_dir, name="", key=None):
    """Per project matching a name or key: budget, execution ratio, top payees and child counts."""
    s = Study(spark, data_dir, tables=["budget_items", "budgets", "expense_uses", "multi_year_contracts", "payees", "projects", "related_projects"])
    children = {
        "payee_rows": s.table("payees"), "budget_item_rows": s.table("budget_items"),
        "expense_rows": s.table("expense_uses"), "contract_rows": s.table("multi_year_contracts"),
        "related_rows": s.table("related_projects"),
    }
    return A.project_dossier(s.table("projects"), s.current,
                             A.top_payees_per_project(s.table("payees"), 10), children, name, key)


# -- quality -------------------------------------------------------------------------------

def yearly_issues(spark, data_dir):
    """Implausible yearly budget and spending figures, naming the largest project."""
    s = Study(spark, data_dir, tables=["budgets", "payees"])
    return Q.yearly_issues(A.yearly_budget_summary(s.current, s.present_years()),
                           A.yearly_spending_summary(s.table("payees")), s.current)


def row_issues(spark, data_dir):
    """Per budget row: over-execution, huge budget, far-future year, missing name or ministry."""
    return Q.row_issues(Study(spark, data_dir, tables=["budgets"]).table("budgets"))


def quality_report(spark, data_dir, out=None):
    """Yearly and row issues as one register, ordered by severity, year and project.

    The register is written under ``out`` or a new shared folder.
    """
    s = Study(spark, data_dir, tables=["budgets", "payees"])
    budgets = stored(s.table("budgets"), "budgets")  # the rules read them four times
    current = A.current_budgets(budgets)
    yearly = Q.yearly_issues(A.yearly_budget_summary(current, s.present_years()),
                             A.yearly_spending_summary(s.table("payees")), current)
    root = out or fresh_output_dir(spark, "issue-register")
    Q.quality_report(yearly, Q.row_issues(budgets)).write.parquet(root)
    return Q.in_report_order(spark.read.parquet(root))


# -- keyword search --------------------------------------------------------------------------

SEARCH_KEYWORDS = ["スポーツ", "議員"]


def search_all_columns(spark, data_dir, keywords=SEARCH_KEYWORDS):
    """Per keyword and review year: projects and cells holding the keyword anywhere."""
    s = Study(spark, data_dir)
    return S.search_all_columns(s.build.cleaned_review_cells, s.build.ids, keywords)


def keyword_context(spark, data_dir, keyword="スポーツ"):
    """Per project with a keyword hit: hit columns and the text around the first hit."""
    s = Study(spark, data_dir)
    return S.keyword_context(s.build.cleaned_review_cells, s.build.ids, keyword)


# -- writing the tables ----------------------------------------------------------------------

def build_review_tables(spark, data_dir, years=None, out=None, fmt="parquet"):
    """Write the twelve tables (only ``years`` when given) and return rows per table and year.

    ``out`` defaults to a fresh folder under the session's shared checkpoint folder.
    """
    s = Study(spark, data_dir, years)
    root = out or fresh_output_dir(spark, "review-tables")
    B.build_review_tables(s.build, root, fmt, years=years)
    return B.written_counts(spark, root, years=years)


# -- profiling and schema drift -----------------------------------------------------------------

def infer_column_types(spark, data_dir):
    """Type and nullability of every sheet column, inferred from its cell text."""
    return R.infer_column_types(Study(spark, data_dir).cells)


def profile_columns(spark, data_dir):
    """Counts, distinct values, statistics and first samples of every sheet column."""
    return R.profile_columns(Study(spark, data_dir).cells)


def corpus_summary(spark, data_dir):
    """Sheets, total and mean source rows and columns over all workbooks."""
    s = Study(spark, data_dir)
    return R.corpus_summary(_column_catalog(s.tagged), s.tagged)


def diff_schemas(spark, data_dir, year_a=None, year_b=None):
    """Review-sheet headers of two years (default: the two latest) compared."""
    s = Study(spark, data_dir)
    if year_a is None or year_b is None:
        ys = s.present_year_list()
        year_a, year_b = ys[-2], ys[-1]
    review = s.build.review_cells
    return R.diff_schemas(s.build.cleaned_headers, R.infer_column_types(review), year_a, year_b)


# Column counts of the newer release's tables that the built tables are compared with.
def _published_targets(s: Study) -> dict[str, DataFrame]:
    return {"budgets": s.batch.published_budgets, "payees": s.batch.published_payees}


def table_gaps(spark, data_dir):
    """Per review year, whether the built budgets and payees miss or lack columns of the newer release."""
    return _table_gaps(Study(spark, data_dir, tables=["budgets", "payees"]))


def _table_gaps(s: Study) -> DataFrame:
    targets = {k: len(v.columns) for k, v in _published_targets(s).items()}
    built = {"budgets": s.table("budgets"), "payees": s.table("payees")}
    return R.table_gaps(built, targets, s.present_years())


def column_coverage(spark, data_dir):
    """Per target column and review year, whether some sheet header matches it."""
    s = Study(spark, data_dir)
    return R.column_coverage(s.build.headers.select("review_year", "header"), s.batch.column_aliases)


def suggest_mappings(spark, data_dir, n=3):
    """Best fuzzy-matching target columns for each unmatched sheet column."""
    s = Study(spark, data_dir)
    return R.suggest_mappings(s.build.headers.select("review_year", "header"), s.batch.column_aliases, n)


def column_gap_study(spark, data_dir):
    """One report of table gaps, column coverage and mapping suggestions, row per finding."""
    s = Study(spark, data_dir, tables=["budgets", "payees"])
    headers = s.build.headers.select("review_year", "header")
    gaps = _table_gaps(s).select(
        F.lit("table_gap").alias("kind"), "review_year", F.col("table_name").alias("name"),
        F.col("status").alias("detail"), F.col("built_columns").cast("double").alias("value"))
    cov = R.column_coverage(headers, s.batch.column_aliases).select(
        F.lit("coverage").alias("kind"), "review_year", F.col("target_name").alias("name"),
        F.when(F.col("present"), "present").otherwise("absent").alias("detail"),
        F.col("coverage_pct").alias("value"))
    sug = R.suggest_mappings(headers, s.batch.column_aliases).select(
        F.lit("suggestion").alias("kind"), F.lit(None).cast("int").alias("review_year"),
        F.col("column_name").alias("name"),
        F.concat_ws(":", F.col("target_name"), F.col("priority")).alias("detail"),
        F.col("score").alias("value"))
    return gaps.unionByName(cov).unionByName(sug)


# Order of a project's rows in each built table, for first-appearance samples in profiles.
# The blocks of one project's payees are single letters, or all of them GROUP.
_PROFILE_PLACES = {
    "organizations": "seq", "projects": "0", "policies_laws": "array_position(array('law', 'plan', 'policy'), kind)",
    "subsidy_terms": "seq", "related_projects": "seq", "budgets": "budget_year", "budget_items": "seq", "evaluations": "0",
    "payees": "ascii(block) * 10000000000 + slot", "expense_uses": "seq", "multi_year_contracts": "seq", "remarks": "0",
}


def _profiles(s: Study, root: str) -> tuple[DataFrame, DataFrame]:
    """Column profiles of the twelve tables, stored under ``root``, and their JSON documents, written there too."""
    tables = {name: s.table(name) for name in _PROFILE_PLACES}
    counts = stored(R.value_counts(tables, {name: F.expr(place) for name, place in _PROFILE_PLACES.items()}), "values")
    R.profile_values(counts).write.parquet(f"{root}/profile")
    profile = s.spark.read.parquet(f"{root}/profile")
    documents = stored(W.profile_documents(profile, {name: table.columns for name, table in tables.items()}), "documents")
    W.write_profile_documents(documents, f"{root}/documents")
    return profile, documents


def profile_release_tables(spark, data_dir, out=None):
    """Profile every column of every built table per review year.

    The profiles are also written as JSON documents, under ``out`` or a new shared folder.
    """
    return _profiles(Study(spark, data_dir), out or fresh_output_dir(spark, "profiles"))[0]


def write_profiles(spark, data_dir, out=None):
    """The profiles of all built tables as JSON: a document per table and review year, and one with all of them.

    Each document is a file under ``out``, or a new shared folder, and a row of the result.
    """
    return _profiles(Study(spark, data_dir), out or fresh_output_dir(spark, "profiles"))[1]


def export_release_files(spark, data_dir, out=None):
    """The twelve tables as CSV files in the published layout, one per table and review year; one row per file."""
    s = Study(spark, data_dir)
    root = fresh_output_dir(spark, "review-tables")
    B.build_review_tables(s.build, root)
    return W.export_release_files(spark, root, s.build.common, out or fresh_output_dir(spark, "release-files"))


# -- vocabulary --------------------------------------------------------------------------------

def term_frequencies(spark, data_dir):
    """Katakana long-vowel words over all cells, per review year and overall."""
    return V.term_frequencies(_long_vowel_cells(Study(spark, data_dir)))


def _distinct_where(s: Study, condition) -> DataFrame:
    """Distinct cells meeting ``condition``, filtered before the deduplicating shuffle.

    Repeated cells are exact copies, so filtering first changes nothing but the
    volume shuffled.
    """
    return C.distinct_cells(s.tagged.where(condition))


def _long_vowel_cells(s: Study) -> DataFrame:
    return _distinct_where(s, F.col("value").contains("ー"))


def _dash_cells(s: Study) -> DataFrame:
    return _distinct_where(s, F.col("value").contains("-"))


def _classified(s: Study, topics=()):
    return V.classify_terms(V.overall_terms(V.term_frequencies(_long_vowel_cells(s))), topics)


def classify_terms(spark, data_dir, topics=()):
    """Rank, frequency band, tier, length and long-vowel count of each vocabulary word."""
    return _classified(Study(spark, data_dir), topics)


def term_distribution(spark, data_dir):
    """Words and occurrences per frequency band, with running totals and coverage."""
    return V.term_distribution(_classified(Study(spark, data_dir)))


def select_terms(spark, data_dir, min_occurrences=10):
    """Frequent or loan-word-shaped vocabulary worth protecting from dash repair."""
    return V.select_terms(_classified(Study(spark, data_dir)), min_occurrences)


def spelling_variants(spark, data_dir):
    """Spellings that differ only by ー or '-', grouped, with the dash share."""
    s = Study(spark, data_dir)
    return V.spelling_variants(_distinct_where(s, F.col("value").rlike("[ー\\-]")))


def damaged_terms(spark, data_dir):
    """Dash words that survive cleaning, their long-vowel form and dictionary coverage."""
    s = Study(spark, data_dir)
    return V.damaged_terms(s.cells, C.normalize_cells(s.cells, s.repairs), s.batch.spelling_repairs)


def misspelling_rates(spark, data_dir):
    """Per vocabulary word: cells holding its dash misspelling, rate and first contexts."""
    s = Study(spark, data_dir)
    return V.misspelling_rates(_dash_cells(s), V.overall_terms(V.term_frequencies(_long_vowel_cells(s))))


def misspelling_summary(spark, data_dir):
    """Histogram of misuse rates and the pooled rate per frequency tier."""
    s = Study(spark, data_dir)
    terms = V.overall_terms(V.term_frequencies(_long_vowel_cells(s)))
    return V.misspelling_summary(V.misspelling_rates(_dash_cells(s), terms), V.classify_terms(terms))


def cleaning_audit(spark, data_dir):
    """Cells holding a known misspelling, before and after cleaning."""
    s = Study(spark, data_dir)
    patterns = [wrong for wrong, _ in s.repairs]
    return V.cleaning_audit(_distinct_where(s, V.holds_any(F.col("value"), patterns)), s.repairs, patterns)


def vocabulary_study(spark, data_dir):
    """Each long-vowel word with its dash spelling's use: the repair-dictionary study."""
    s = Study(spark, data_dir)
    return V.vocabulary_study(_classified(s), V.spelling_variants(
        _distinct_where(s, F.col("value").rlike("[ー\\-]"))))


# -- the cross-year report ----------------------------------------------------------------------

def historical_budget_report(spark, data_dir, base=None, n=1):
    """One row per review year, the newer release's included: current totals, the largest project,
    name turnover and the change of the every-year names' budget against the base year.

    Exact copies of a row in the newer release count once.
    """
    s = Study(spark, data_dir, tables=["budgets", "projects"])
    # Every part of the report reads these frames again, so each is worked out once.
    release = stored(s.published.dropDuplicates().select(
        F.lit(PUBLISHED_REVIEW_YEAR).alias("review_year"),
        F.col("project_id").try_cast("long").alias("project_id"), "project_name", "ministry",
        "budget_year", "initial", "executed"), "release")
    newest = release.where(F.col("budget_year") == F.col("review_year")).drop("budget_year")
    current = stored(s.current.select(newest.columns).unionByName(newest), "current")
    projects = s.table("projects").select("review_year", "project_name").unionByName(
        release.select("review_year", "project_name"))
    years = s.present_years().union(release.select("review_year")).distinct()
    summary = A.yearly_budget_summary(current, years)
    largest = A.largest_projects(current, n).where(F.col("rank") == 1).select(
        "review_year", F.col("project_name").alias("largest_project"),
        F.col("initial").alias("largest_initial"))
    spans = stored(A.project_lifespans(projects), "lifespans")
    first_seen = spans.groupBy(F.col("first_year").alias("review_year")).agg(
        F.count(F.lit(1)).alias("names_first_seen"))
    last_seen = spans.groupBy(F.col("last_year").alias("review_year")).agg(
        F.count(F.lit(1)).alias("names_last_seen"))
    b = base if base is not None else BASELINE_YEAR
    every = spans.where("persistent_n").select("project_name")
    per_year = current.join(every, "project_name", "left_semi").groupBy("review_year").agg(
        F.sum(F.coalesce("initial", F.lit(0))).alias("persistent_initial"))
    base_row = per_year.where(F.col("review_year") == b).select(
        F.col("persistent_initial").alias("_base"))
    change = with_constants(per_year, base_row).select(
        "review_year", "persistent_initial",
        F.try_divide(100.0 * (F.col("persistent_initial") - F.col("_base")).cast("double"),
                     F.col("_base").cast("double")).alias("persistent_pct_vs_base"))
    return (
        summary.join(largest, "review_year", "left")
        .join(first_seen, "review_year", "left").join(last_seen, "review_year", "left")
        .join(change, "review_year", "left")
        .select("review_year", "rows", "initial_sum", "executed_sum", "execution_pct",
                "largest_project", "largest_initial",
                F.coalesce("names_first_seen", F.lit(0)).alias("names_first_seen"),
                F.coalesce("names_last_seen", F.lit(0)).alias("names_last_seen"),
                "persistent_initial", "persistent_pct_vs_base")
    )


# -- incremental ingest -------------------------------------------------------------------------

def incremental_release_ingest(spark, data_dir, out=None, files_per_batch=None):
    """Rebuild only the review years whose workbooks are new or re-issued since the last run.

    ``out`` holds the stream checkpoint, the processed-file state, the cell store
    and the tables; reuse it across runs.  Defaults to a fresh folder under the
    session's shared checkpoint folder (which makes every run a first run).
    """
    s = Study(spark, data_dir)
    root = out or fresh_output_dir(spark, "incremental")
    repairs = s.repairs

    def make_build(cells):
        return ReviewBuild(cells, repairs, s.batch.ministries, s.batch.ministry_aliases)

    cells_path = os.path.join(data_dir, "sheet_cells.parquet")
    return I.run_incremental(spark, cells_path, root, s.batch.manifest, make_build, files_per_batch)
