"""The newer, already relational release: cleaning, units and its summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kohyo.functions.text import clean_column
from kohyo.functions.values import MONEY, blank, parse_number
from kohyo.operators.stats import exact_median, with_constants

YEN_PER_MILLION = 1_000_000

# Published budget columns, in release order, and the internal amount names they become.
BUDGET_AMOUNTS = [
    ("initial_total", "initial"), ("supplementary_total", "supplementary"),
    ("carried_in_total", "carried_in"), ("carried_out_total", "carried_out"),
    ("reserve_total", "reserve"), ("budget_total", "total"), ("executed_total", "executed"),
]


def _cleaned(col: str, repairs: Sequence[tuple[str, str]]) -> Column:
    c = clean_column(F.col(col), repairs)
    return F.when(~blank(c), c)


def to_million_yen(amount: Column, unit: str | None) -> Column:
    """Yen (or an undeclared unit, which the release uses for yen) to million yen."""
    if unit in ("yen", None):
        return (amount / F.lit(YEN_PER_MILLION)).cast(MONEY)
    return amount.cast(MONEY)


def normalize_published_budgets(budgets: DataFrame, repairs: Sequence[tuple[str, str]],
                                unit: str | None = "yen") -> DataFrame:
    """Clean every text cell, rename to internal names and convert amounts to million yen.

    Repeated rows are kept; the execution ratio (a fraction) becomes a percent.
    """
    cols = {c: _cleaned(c, repairs) for c in budgets.columns}
    return budgets.select(
        cols["project_code"].alias("project_id"),
        cols["project_name"].alias("project_name"),
        cols["ministry_name"].alias("ministry"),
        cols["bureau_name"].alias("bureau"),
        cols["account_kind"].alias("account_type"),
        cols["fiscal_year"].try_cast("int").alias("budget_year"),
        *[to_million_yen(parse_number(cols[src]), unit).alias(dst) for src, dst in BUDGET_AMOUNTS],
        (parse_number(cols["execution_ratio"]).cast("double") * 100).alias("execution_rate"),
    )


def normalize_published_payees(payees: DataFrame, repairs: Sequence[tuple[str, str]],
                               unit: str | None = "yen") -> DataFrame:
    """Distinct payee rows, cleaned, with the amount in million yen."""
    cols = {c: _cleaned(c, repairs) for c in payees.columns}
    return payees.dropDuplicates().select(
        *[cols[c].alias(c) for c in payees.columns if c != "amount_yen"],
        to_million_yen(parse_number(cols["amount_yen"]), unit).alias("amount"),
    )


def budget_year_summary(release: DataFrame) -> DataFrame:
    """Per budget year: distinct projects, sums and executed over total (percent)."""
    d = release.dropDuplicates()
    agg = d.groupBy("budget_year").agg(
        F.count_distinct("project_id").alias("projects"),
        F.sum("initial").alias("initial_sum"),
        F.sum("total").alias("total_sum"),
        F.sum("executed").alias("executed_sum"),
    )
    ratio = F.try_divide(100 * F.col("executed_sum").cast("double"), F.col("total_sum").cast("double"))
    return agg.select("budget_year", "projects",
                      F.col("initial_sum").cast("decimal(38,6)").alias("initial_sum"),
                      F.col("total_sum").cast("decimal(38,6)").alias("total_sum"),
                      F.col("executed_sum").cast("decimal(38,6)").alias("executed_sum"),
                      ratio.alias("executed_over_total"))


# Left-closed execution-rate bands (percent) and their names.
RATE_BANDS = [("<50", None, 50.0), ("50-80", 50.0, 80.0), ("80-95", 80.0, 95.0),
              ("95-100", 95.0, 100.0), ("100-105", 100.0, 105.0), (">=105", 105.0, None)]


def execution_rate_bands(release: DataFrame) -> DataFrame:
    """Histogram of execution rates in left-closed bands, with overall mean and median."""
    spark = release.sparkSession
    rated = release.dropDuplicates().where(F.col("execution_rate").isNotNull())
    rate = F.col("execution_rate")
    band = None
    for name, lo, hi in RATE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (rate >= lo)
        if hi is not None:
            cond = cond & (rate < hi)
        band = F.when(cond, name) if band is None else band.when(cond, name)
    counts = rated.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("rows"))
    # One-row overall statistics, attached to the six band rows by a constant key.
    overall = with_constants(
        rated.agg(F.count(F.lit(1)).alias("all_rows"), F.avg(rate).alias("mean_rate")),
        exact_median(rated, "execution_rate", out="median_rate")).withColumn("_k", F.lit(1))
    names = spark.createDataFrame([(n, i, 1) for i, (n, _, _) in enumerate(RATE_BANDS)],
                                  "band string, ord int, _k int")
    return (
        names.join(counts, "band", "left")
        .join(F.broadcast(overall), "_k", "left")
        .select("band", F.coalesce("rows", F.lit(0)).alias("rows"),
                F.when(F.col("all_rows") > 0, 100.0 * F.coalesce("rows", F.lit(0)) / F.col("all_rows"))
                .otherwise(F.lit(0.0)).alias("share"),
                "mean_rate", "median_rate", "ord")
        .orderBy("ord").drop("ord")
    )


def payee_statistics(payees: DataFrame) -> DataFrame:
    """One row of statistics over distinct, cleaned payee rows (amounts in million yen)."""
    amt = F.col("amount")
    stats = payees.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("payee_name").alias("distinct_payees"),
        F.count_distinct("project_code", "block_number").alias("blocks"),
        F.sum(amt).cast("decimal(38,6)").alias("amount_sum"),
        F.avg(amt.cast("double")).alias("amount_mean"),
        (100.0 * F.count_if(F.col("corporate_number").isNotNull()) / F.count(F.lit(1)))
        .alias("with_corporate_pct"),
    )
    return with_constants(stats, exact_median(payees, "amount", out="amount_median")).select(
        "rows", "distinct_payees", "blocks", "amount_sum", "amount_mean", "amount_median",
        "with_corporate_pct")


# Reference SQL (DuckDB dialect) over the raw release for the two summaries above.
# The release's amounts, rates, years and codes are plain ASCII digits, commas and
# dashes, so they parse without the text-cleaning chain.
_PUBLISHED_ROWS_SQL = """
WITH raw AS (SELECT DISTINCT * FROM published_budgets),
parsed AS (
    SELECT
        trim(project_code) AS project_id,
        TRY_CAST(trim(fiscal_year) AS INTEGER) AS budget_year,
        CASE WHEN regexp_full_match(trim(replace(replace(initial_total, ',', ''), '円', '')),
                                    '[+-]?[0-9]+(\\.[0-9]+)?')
             THEN CAST(trim(replace(replace(initial_total, ',', ''), '円', '')) AS DECIMAL(28,6)) / 1000000
        END AS initial,
        CASE WHEN regexp_full_match(trim(replace(replace(budget_total, ',', ''), '円', '')),
                                    '[+-]?[0-9]+(\\.[0-9]+)?')
             THEN CAST(trim(replace(replace(budget_total, ',', ''), '円', '')) AS DECIMAL(28,6)) / 1000000
        END AS total,
        CASE WHEN regexp_full_match(trim(replace(replace(executed_total, ',', ''), '円', '')),
                                    '[+-]?[0-9]+(\\.[0-9]+)?')
             THEN CAST(trim(replace(replace(executed_total, ',', ''), '円', '')) AS DECIMAL(28,6)) / 1000000
        END AS executed,
        CASE WHEN regexp_full_match(trim(replace(replace(execution_ratio, ',', ''), '円', '')),
                                    '[+-]?[0-9]+(\\.[0-9]+)?')
             THEN CAST(trim(replace(replace(execution_ratio, ',', ''), '円', '')) AS DOUBLE) * 100
        END AS execution_rate
    FROM raw
)
"""

BUDGET_YEAR_SUMMARY_SQL = _PUBLISHED_ROWS_SQL + """
SELECT budget_year, COUNT(DISTINCT project_id) AS projects,
       SUM(initial) AS initial_sum, SUM(total) AS total_sum,
       SUM(executed) AS executed_sum,
       CASE WHEN SUM(total) <> 0 THEN 100.0 * CAST(SUM(executed) AS DOUBLE) / CAST(SUM(total) AS DOUBLE) END
           AS executed_over_total
FROM parsed GROUP BY budget_year
"""

EXECUTION_RATE_BANDS_SQL = _PUBLISHED_ROWS_SQL + """
, rated AS (SELECT execution_rate AS r FROM parsed WHERE execution_rate IS NOT NULL),
bands(band, ord, lo, hi) AS (VALUES
    ('<50', 0, NULL, 50.0), ('50-80', 1, 50.0, 80.0), ('80-95', 2, 80.0, 95.0),
    ('95-100', 3, 95.0, 100.0), ('100-105', 4, 100.0, 105.0), ('>=105', 5, 105.0, NULL)),
overall AS (SELECT COUNT(*) AS n, AVG(r) AS mean_rate, MEDIAN(r) AS median_rate FROM rated)
SELECT b.band,
       (SELECT COUNT(*) FROM rated WHERE (b.lo IS NULL OR r >= b.lo) AND (b.hi IS NULL OR r < b.hi)) AS rows,
       CASE WHEN o.n > 0 THEN 100.0 * (SELECT COUNT(*) FROM rated
            WHERE (b.lo IS NULL OR r >= b.lo) AND (b.hi IS NULL OR r < b.hi)) / o.n ELSE 0.0 END AS share,
       o.mean_rate, o.median_rate
FROM bands b, overall o
"""
