"""Quality rules: they report implausible figures and never correct them.

Amounts are in million yen; every comparison is strict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISSUE_COLUMNS = ["severity", "rule", "review_year", "project_id", "project_name", "message_value"]

# Thresholds in million yen (a yearly initial budget above one quadrillion yen is implausible, ...).
YEARLY_INITIAL_LIMIT = 1e9
LARGEST_PROJECT_LIMIT = 1e6
YEARLY_SPENDING_LIMIT = 5e8
MEAN_SPENDING_LIMIT = 1e4
RATE_HIGH, RATE_LOW = 200.0, 50.0
OVER_EXECUTION_FACTOR = 1.5
HUGE_BUDGET_LIMIT = 1e6
FUTURE_YEARS = 2


def _issue(severity: str | None, rule: str, fired: Column, value: Column,
           project_id: Column | None = None, project_name: Column | None = None) -> Column:
    return F.struct(
        F.lit(severity).cast("string").alias("severity"), F.lit(rule).alias("rule"),
        fired.alias("fired"),
        (project_id if project_id is not None else F.lit(None)).cast("long").alias("project_id"),
        (project_name if project_name is not None else F.lit(None)).cast("string").alias("project_name"),
        value.cast("double").alias("message_value"))


def yearly_issues(budget_summary: DataFrame, spending_summary: DataFrame,
                  current: DataFrame) -> DataFrame:
    """Yearly totals, means and rates outside plausible bounds; names the largest project."""
    largest = current.where(F.col("initial").isNotNull()).groupBy("review_year").agg(
        F.min_by(F.struct("project_id", "project_name"),
                 F.struct(F.lit(0) - F.col("initial"), F.col("project_id"))).alias("top"))
    b = budget_summary.join(largest, "review_year", "left")
    pct = F.col("execution_pct")
    b_rules = F.array(
        _issue("HIGH", "yearly_initial", F.col("initial_sum") > YEARLY_INITIAL_LIMIT, F.col("initial_sum")),
        _issue("HIGH", "largest_project", F.col("max_initial") > LARGEST_PROJECT_LIMIT, F.col("max_initial"),
               F.col("top.project_id"), F.col("top.project_name")),
        _issue(None, "execution_rate", (pct > RATE_HIGH) | ((pct < RATE_LOW) & (F.col("rows") > 0)), pct),
    )
    s = spending_summary
    s_rules = F.array(
        _issue("HIGH", "yearly_spending", F.col("amount_sum") > YEARLY_SPENDING_LIMIT, F.col("amount_sum")),
        _issue("MEDIUM", "mean_spending", F.col("amount_mean") > MEAN_SPENDING_LIMIT, F.col("amount_mean")),
    )
    fired = b.select("review_year", F.inline(F.filter(b_rules, lambda r: F.coalesce(r["fired"], F.lit(False))))) \
        .unionByName(s.select("review_year",
                              F.inline(F.filter(s_rules, lambda r: F.coalesce(r["fired"], F.lit(False))))))
    return fired.select(*ISSUE_COLUMNS)


def row_issues(budgets: DataFrame) -> DataFrame:
    """Per budgets row and firing rule, in one scan."""
    init, exe = F.col("initial"), F.col("executed")

    def empty(c: Column) -> Column:
        return c.isNull() | (F.trim(c) == "")

    rules = F.array(
        _issue("LOW", "over_execution", (init > 0) & (exe > OVER_EXECUTION_FACTOR * init),
               F.try_divide(exe.cast("double"), init.cast("double"))),
        _issue(None, "huge_budget", init > HUGE_BUDGET_LIMIT, init),
        _issue("MEDIUM", "future_year", F.col("budget_year") > F.col("review_year") + FUTURE_YEARS,
               F.col("budget_year")),
        _issue("HIGH", "missing_ministry", empty(F.col("ministry")), F.lit(None)),
        _issue("HIGH", "missing_name", empty(F.col("project_name")), F.lit(None)),
    )
    hits = budgets.select("review_year", F.col("project_id").alias("_pid"), "budget_year",
                          F.col("project_name").alias("_pname"),
                          F.inline(F.filter(rules, lambda r: F.coalesce(r["fired"], F.lit(False)))))
    return hits.select("severity", "rule", "review_year", F.col("_pid").alias("project_id"),
                       "budget_year", F.col("_pname").alias("project_name"), "message_value")


def quality_report(yearly: DataFrame, rows: DataFrame) -> DataFrame:
    """One register: severity (HIGH, MEDIUM, LOW, NULL), year, project (NULL first), rule."""
    return in_report_order(yearly.select(*ISSUE_COLUMNS).unionByName(rows.select(*ISSUE_COLUMNS)).distinct())


def in_report_order(register: DataFrame) -> DataFrame:
    sev = F.col("severity")
    order = F.when(sev == "HIGH", 0).when(sev == "MEDIUM", 1).when(sev == "LOW", 2).otherwise(3)
    return register.orderBy(order, "review_year", F.col("project_id").asc_nulls_first(), "rule")
