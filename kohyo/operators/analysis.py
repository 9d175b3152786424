"""Cross-year budget analyses over the built review tables.

Inputs are the tables of ``ReviewBuild``: ``projects``, ``budgets``, ``payees``
and friends, keyed by ``(review_year, project_id)``.  Projects link across
years only by name (and ministry); IDs restart every year.

Aggregations use partial (map-side) aggregation; rankings per year use
``row_number() <= n``, which Spark plans as a per-partition group limit before
the shuffle, so a large year never travels whole to one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kohyo.functions.values import MONEY, MONEY_SUM
from kohyo.operators.stats import exact_median, with_constants

DEFAULT_KEYWORDS = ["スポーツ", "オリンピック"]

# Substrings that identify standing programmes (pensions, insurance benefits, grants),
# in matching order, and the subset that does not count when the name has a '('.
RECURRING_PATTERNS = [
    "基礎年金給付",
    "保険給付に必要な経費",
    "医療保険給付費国庫負担金",
    "保険料等交付金",
    "保護費負担金",
    "失業等給付費",
    "介護給付費",
    "子どものための教育・保育給付",
    "義務教育費国庫負担金に必要な経費",
    "障害者自立支援給付",
    "児童手当等交付金",
    "国立大学法人の運営",
    "防災・安全交付金",
    "道路事業(直轄・改築等)",
    "社会資本整備総合交付金",
    "国民年金給付",
    "年金生活者支援給付金の支給に必要な経費",
]
RECURRING_MARKED = ["防災・安全交付金", "社会資本整備総合交付金"]


def zero_money(c: Column, t: str = MONEY_SUM) -> Column:
    return F.coalesce(c, F.lit(0).cast(t))


def years_frame(spark, years: Iterable[int]) -> DataFrame:
    return spark.createDataFrame([(int(y),) for y in years], "review_year int")


# -- filters and keys ----------------------------------------------------------------------

def current_budgets(budgets: DataFrame) -> DataFrame:
    """Rows whose budget year is the review year (restatements not counted twice)."""
    return budgets.where(F.col("budget_year") == F.col("review_year")).select(
        "review_year", "project_id", "project_name", "ministry", "initial", "executed", "total",
        "execution_rate")


def name_key(c: Column) -> Column:
    """Trimmed name with whitespace runs collapsed to one space."""
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def recurring_key(c: Column, rewrites: Sequence[tuple[str, str]] = ()) -> Column:
    """Name with ASCII parentheses, no '／' or space before '(', then literal rewrites."""
    out = F.translate(c, "（）", "()")
    out = F.replace(out, F.lit("／("), F.lit("("))
    out = F.replace(out, F.lit(" ("), F.lit("("))
    for old, new in rewrites:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def canonical_project_names(names: DataFrame, rewrites: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """One row per distinct non-NULL project_name with its cross-year keys."""
    d = names.select("project_name").where(F.col("project_name").isNotNull()).distinct()
    return d.select("project_name", name_key(F.col("project_name")).alias("name_key"),
                    recurring_key(F.col("project_name"), rewrites).alias("recurring_key"))


def _contains_ci(c: Column, kw: str) -> Column:
    return F.coalesce(F.lower(c).contains(kw.lower()), F.lit(False))


def keyword_cohort(projects: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Projects whose name or purpose contains a keyword, ignoring case."""
    name, purpose = F.col("project_name"), F.col("purpose")
    matched = None
    for kw in keywords:
        matched = F.when(_contains_ci(name, kw), F.lit(kw)) if matched is None \
            else matched.when(_contains_ci(name, kw), F.lit(kw))
    for kw in keywords:
        matched = matched.when(_contains_ci(purpose, kw), F.lit(kw))
    return projects.select("review_year", "project_id", "project_name", "ministry",
                           matched.alias("matched")).where(F.col("matched").isNotNull())


def flag_recurring(projects: DataFrame, patterns: Sequence[str] = RECURRING_PATTERNS,
                   marked: Iterable[str] = RECURRING_MARKED,
                   rewrites: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Flag standing programmes by the first pattern their canonical name contains."""
    key = recurring_key(F.col("project_name"), rewrites)
    pattern = None
    for p in patterns:
        hit = F.coalesce(key.contains(p), F.lit(False))
        pattern = F.when(hit, F.lit(p)) if pattern is None else pattern.when(hit, F.lit(p))
    if pattern is None:
        pattern = F.lit(None).cast("string")
    marked = list(marked)
    out = projects.select("review_year", "project_id", key.alias("recurring_key"),
                          pattern.alias("pattern"))
    excluded = F.col("pattern").isin(marked) & F.col("recurring_key").contains("(") if marked \
        else F.lit(False)
    return out.withColumn("recurring", F.col("pattern").isNotNull() & ~F.coalesce(excluded, F.lit(False)))


# -- joins ---------------------------------------------------------------------------------

def enrich_budgets(current: DataFrame, projects: DataFrame, ids: DataFrame) -> DataFrame:
    p = projects.select("review_year", "project_id", F.col("project_name").alias("_pn"),
                        F.col("ministry").alias("_pm"))
    f = ids.select("review_year", "project_id", "file")
    return (current.join(p, ["review_year", "project_id"], "left")
            .join(f, ["review_year", "project_id"], "left")
            .select("review_year", "project_id",
                    F.coalesce("_pn", "project_name").alias("project_name"),
                    F.coalesce("_pm", "ministry").alias("ministry"),
                    "file", "initial", "executed"))


def cohort_budget(cohort: DataFrame, current: DataFrame, years: DataFrame) -> DataFrame:
    """Per listed year: distinct cohort projects and their summed current initial budget."""
    members = cohort.select("review_year", "project_id").distinct()
    counts = members.groupBy("review_year").agg(F.count(F.lit(1)).alias("projects"))
    money = current.join(members, ["review_year", "project_id"], "left_semi") \
        .groupBy("review_year").agg(F.sum("initial").alias("initial"))
    return (years.join(counts, "review_year", "left").join(money, "review_year", "left")
            .select("review_year", F.coalesce("projects", F.lit(0)).cast("long").alias("projects"),
                    zero_money(F.col("initial")).cast(MONEY_SUM).alias("initial")))


def ministry_budget(projects: DataFrame, organizations: DataFrame, budgets: DataFrame,
                    year: int) -> DataFrame:
    key = ["review_year", "project_id"]
    p = projects.where(F.col("review_year") == year).select(*key)
    o = organizations.where(F.col("review_year") == year).select(*key, "ministry", "ministry_order")
    b = budgets.where((F.col("review_year") == year) & (F.col("budget_year") == year)) \
        .select(*key, "initial")
    j = p.join(o, key).join(b, key).where(F.col("ministry").isNotNull())
    return (j.groupBy("ministry").agg(F.min("ministry_order").alias("ministry_order"),
                                      F.count_distinct("project_id").alias("projects"),
                                      F.sum("initial").cast(MONEY_SUM).alias("initial"))
            .orderBy(F.col("initial").desc_nulls_last(), "ministry"))


def execution_by_verdict(evaluations: DataFrame, current: DataFrame, year: int) -> DataFrame:
    key = ["review_year", "project_id"]
    e = evaluations.where(F.col("review_year") == year).select(*key, "verdict")
    c = current.where(F.col("review_year") == year).select(*key, "execution_rate")
    return (e.join(c, key).where(F.col("verdict").isNotNull())
            .groupBy("verdict").agg(F.count(F.lit(1)).alias("rows"),
                                    F.avg("execution_rate").alias("mean_rate")))


# -- yearly summaries ----------------------------------------------------------------------

def yearly_volume(ids: DataFrame, budgets: DataFrame, payees: DataFrame,
                  review_columns: DataFrame) -> DataFrame:
    """Rows, workbooks and cells per review year.

    ``review_columns`` is the column catalog of the review sheets: the filled rows
    of all columns are the distinct cells.
    """
    k = "review_year"
    projects = ids.groupBy(k).agg(F.count(F.lit(1)).alias("projects"),
                                  F.count_distinct("file").alias("files"))
    b = budgets.groupBy(k).agg(F.count(F.lit(1)).alias("budget_rows"))
    p = payees.groupBy(k).agg(F.count(F.lit(1)).alias("payee_rows"))
    c = review_columns.groupBy(k).agg(F.sum("filled_rows").alias("cells"))
    return (projects.join(b, k, "left").join(p, k, "left").join(c, k, "left")
            .select(k, "projects", F.coalesce("budget_rows", F.lit(0)).alias("budget_rows"),
                    F.coalesce("payee_rows", F.lit(0)).alias("payee_rows"), "files",
                    F.coalesce("cells", F.lit(0)).alias("cells")))


def yearly_budget_summary(current: DataFrame, years: DataFrame) -> DataFrame:
    """Per review year (all of ``years``): current-year totals with NULL amounts as 0."""
    init = zero_money(F.col("initial"), MONEY)
    exe = zero_money(F.col("executed"), MONEY)
    agg = current.groupBy("review_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(init).alias("initial_sum"), F.sum(exe).alias("executed_sum"),
        F.max(init).alias("max_initial"),
        F.min(F.when(init > 0, init)).alias("min_positive_initial"))
    pct = F.when(F.col("initial_sum") > 0,
                 100 * F.col("executed_sum").cast("double") / F.col("initial_sum").cast("double")) \
        .otherwise(F.lit(0.0))
    return (years.join(agg, "review_year", "left").select(
        "review_year", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        zero_money(F.col("initial_sum")).cast(MONEY_SUM).alias("initial_sum"),
        zero_money(F.col("executed_sum")).cast(MONEY_SUM).alias("executed_sum"),
        pct.alias("execution_pct"),
        zero_money(F.col("max_initial"), MONEY).cast(MONEY).alias("max_initial"),
        zero_money(F.col("min_positive_initial"), MONEY).cast(MONEY).alias("min_positive_initial")))


def yearly_spending_summary(payees: DataFrame) -> DataFrame:
    amt = zero_money(F.col("amount"), MONEY)
    agg = payees.groupBy("review_year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(amt).alias("amount_sum"),
        F.max(amt).alias("max_amount"), F.min(F.when(amt > 0, amt)).alias("min_positive_amount"))
    return agg.select(
        "review_year", "rows", F.col("amount_sum").cast(MONEY_SUM).alias("amount_sum"),
        (F.col("amount_sum").cast("double") / F.col("rows")).alias("amount_mean"),
        F.col("max_amount").cast(MONEY).alias("max_amount"),
        zero_money(F.col("min_positive_amount"), MONEY).cast(MONEY).alias("min_positive_amount"))


def measure_totals(budgets: DataFrame, payees: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per year and amount measure: total, positive-value statistics and unit flags."""
    stack = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(MONEY).alias("v"))
                                for m in measures]))
    long = budgets.select("review_year", stack.alias("s")).select("review_year", "s.measure", "s.v") \
        .unionByName(payees.select("review_year", F.lit("amount").alias("measure"),
                                   F.col("amount").cast(MONEY).alias("v")))
    pos = F.when(F.col("v") > 0, F.col("v"))
    agg = long.groupBy("review_year", "measure").agg(
        F.sum("v").alias("total"), F.count(pos).alias("positive_count"),
        F.min(pos).alias("min_positive"), F.max(pos).alias("max_positive"),
        F.avg(pos.cast("double")).alias("mean_positive"))
    return agg.select(
        "review_year", "measure", zero_money(F.col("total")).cast(MONEY_SUM).alias("total"),
        "positive_count", F.col("min_positive").cast(MONEY), F.col("max_positive").cast(MONEY),
        "mean_positive",
        F.coalesce(F.col("max_positive") > 1_000_000, F.lit(False)).alias("too_large"),
        F.coalesce(F.col("min_positive") < 0.01, F.lit(False)).alias("too_small"))


def multi_year_averages(budget_summary: DataFrame, spending_summary: DataFrame) -> DataFrame:
    b = budget_summary.where(F.col("rows") > 0).agg(
        F.lit("budget").alias("summary"), F.count(F.lit(1)).alias("years"),
        F.avg(F.col("initial_sum").cast("double")).alias("mean_sum"),
        F.avg(F.col("executed_sum").cast("double")).alias("mean_second"),
        F.avg("execution_pct").alias("mean_rate"))
    s = spending_summary.agg(
        F.lit("spending").alias("summary"), F.count(F.lit(1)).alias("years"),
        F.avg(F.col("amount_sum").cast("double")).alias("mean_sum"),
        F.avg("amount_mean").alias("mean_second"),
        F.lit(None).cast("double").alias("mean_rate"))
    return b.unionByName(s)


def budget_matrix(current: DataFrame, years: Sequence[int]) -> DataFrame:
    """Project name by review year matrix of summed current initial budget."""
    years = [int(y) for y in years]
    pivoted = current.where(F.col("project_name").isNotNull()) \
        .groupBy("project_name").pivot("review_year", years).agg(F.sum("initial"))
    return pivoted.select("project_name", *[F.col(str(y)).cast(MONEY_SUM).alias(f"y_{y}") for y in years])


# -- lifespans and persistence -------------------------------------------------------------

def project_lifespans(projects: DataFrame) -> DataFrame:
    named = projects.where(F.col("project_name").isNotNull())
    n_years = projects.agg(F.count_distinct("review_year").alias("_N"))
    spans = named.groupBy("project_name").agg(
        F.count_distinct("review_year").alias("years_present"),
        F.min("review_year").alias("first_year"), F.max("review_year").alias("last_year"),
        F.sort_array(F.collect_set("review_year")).alias("years"))
    yp = F.col("years_present")
    return with_constants(spans, n_years).select(
        "project_name", "years_present", "first_year", "last_year", "years",
        (yp == F.col("_N")).alias("persistent_n"), (yp == F.col("_N") - 1).alias("persistent_n1"),
        (yp == F.col("_N") - 2).alias("persistent_n2"))


def persistent_names(lifespans: DataFrame) -> DataFrame:
    """Names present in every year, or in all but one when none are; with that threshold."""
    n = lifespans.where("persistent_n").count()
    flag, offset = ("persistent_n", 0) if n > 0 else ("persistent_n1", 1)
    return lifespans.where(flag).select(
        "project_name", (F.col("years_present") + 0).cast("long").alias("threshold"))


def persistent_by_ministry(projects: DataFrame, persistent: DataFrame) -> DataFrame:
    rows = projects.where(F.col("ministry").isNotNull()).select("project_name", "ministry") \
        .join(persistent, "project_name")
    return rows.groupBy("ministry").agg(F.count_distinct("project_name").alias("names"),
                                        F.max("threshold").alias("threshold"))


def latest_attributes(projects: DataFrame) -> DataFrame:
    """Per name, the last non-NULL start year and ministry in (review_year, project_id) order."""
    order = F.struct("review_year", "project_id")
    return projects.where(F.col("project_name").isNotNull()).groupBy("project_name").agg(
        F.max_by("start_year", F.when(F.col("start_year").isNotNull(), order)).alias("start_year"),
        F.max_by("ministry", F.when(F.col("ministry").isNotNull(), order)).alias("ministry"))


def decade_statistics(persistent: DataFrame, latest: DataFrame, current: DataFrame,
                      year: int, oldest: int = 10) -> DataFrame:
    budget = current.where((F.col("review_year") == year) & F.col("project_name").isNotNull()) \
        .groupBy("project_name").agg(F.sum("initial").alias("budget"))
    named = persistent.select("project_name").join(latest.select("project_name", "start_year"),
                                                   "project_name") \
        .join(budget, "project_name").where((F.col("start_year") >= 1920) & F.col("budget").isNotNull()) \
        .withColumn("decade", (F.floor(F.col("start_year") / 10) * 10).cast("int"))
    stats = named.groupBy("decade").agg(
        F.count(F.lit(1)).alias("projects"), F.avg(F.col("budget").cast("double")).alias("mean_budget"),
        F.stddev_samp(F.col("budget").cast("double")).alias("stddev_budget"),
        F.min("budget").cast(MONEY_SUM).alias("min_budget"),
        F.max("budget").cast(MONEY_SUM).alias("max_budget"))
    w = Window.partitionBy("decade").orderBy("start_year", "project_name")
    old = named.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= oldest) \
        .groupBy("decade").agg(F.median(F.col("budget").cast("double")).alias("oldest_median"))
    return stats.join(old, "decade", "left")


# -- change against a base year ------------------------------------------------------------

def baseline_change(current: DataFrame, base: int, years: Sequence[int]) -> DataFrame:
    """Per name present in every year of ``years``: change of current initial against ``base``."""
    years = sorted({int(y) for y in years} | {int(base)})
    later = [y for y in years if y > base]
    per_year = current.where(F.col("project_name").isNotNull() & F.col("review_year").isin(years)) \
        .groupBy("project_name", "review_year").agg(zero_money(F.sum("initial")).alias("b"))
    b_col = F.col("b")
    wide = per_year.groupBy("project_name").agg(
        F.count_distinct("review_year").alias("_n"),
        *[F.max(F.when(F.col("review_year") == y, b_col)).alias(f"b{y}") for y in years],
        F.min_by("review_year", F.struct(F.lit(0) - b_col, F.col("review_year"))).alias("peak_year"),
        F.min_by("review_year", F.struct(b_col, F.col("review_year"))).alias("trough_year"),
    ).where(F.col("_n") == len(years))
    base_c = F.col(f"b{base}")
    zero = base_c == 0

    def change(y):
        return (F.col(f"b{y}") - base_c).cast(MONEY_SUM)

    def pct(y):
        return F.when(~zero, F.round(100 * (F.col(f"b{y}") - base_c) / base_c, 1).cast("double"))

    if later:
        last_change, last_pct = change(later[-1]), pct(later[-1])
        max_change = F.array_max(F.array(*[change(y) for y in later]))
        min_change = F.array_min(F.array(*[change(y) for y in later]))
        max_pct = F.array_max(F.array(*[pct(y) for y in later]))
        min_pct = F.array_min(F.array(*[pct(y) for y in later]))
    else:
        last_change = max_change = min_change = F.lit(0).cast(MONEY_SUM)
        last_pct = max_pct = min_pct = F.when(~zero, F.lit(0.0))
    return wide.select(
        "project_name", base_c.cast(MONEY_SUM).alias("base"), last_change.alias("last_change"),
        last_pct.alias("last_pct"), max_change.alias("max_change"), min_change.alias("min_change"),
        max_pct.alias("max_pct"), min_pct.alias("min_pct"), "peak_year", "trough_year",
        zero.alias("zero_base"))


def change_summary(changes: DataFrame) -> DataFrame:
    lc = F.col("last_change")
    counts = changes.agg(
        F.count_if(lc > 0).alias("up"), F.count_if(lc < 0).alias("down"), F.count_if(lc == 0).alias("flat"),
        F.avg("last_pct").alias("mean_pct"), F.count_if(F.col("zero_base")).alias("zero_base"))
    med = exact_median(changes, "last_pct", out="median_pct")
    return with_constants(counts, med).select(
        "up", "down", "flat", "mean_pct", "median_pct", "zero_base")


def largest_movers(changes: DataFrame, risers: int = 30, fallers: int = 20) -> DataFrame:
    ok = ~F.col("zero_base")
    r = changes.where(ok & (F.col("max_pct") > 100) & (F.col("max_change") > 10_000)) \
        .orderBy(F.col("max_pct").desc(), "project_name").limit(risers) \
        .select(F.lit("riser").alias("kind"), "project_name", F.col("max_pct").alias("pct"),
                F.col("max_change").alias("change"))
    f = changes.where(ok & (F.col("min_pct") < -50) & (F.col("min_change") < -10_000)) \
        .orderBy(F.col("min_pct").asc(), "project_name").limit(fallers) \
        .select(F.lit("faller").alias("kind"), "project_name", F.col("min_pct").alias("pct"),
                F.col("min_change").alias("change"))
    both = r.unionByName(f)
    w = Window.partitionBy("kind").orderBy(
        F.when(F.col("kind") == "riser", -F.col("pct")).otherwise(F.col("pct")), "project_name")
    return both.withColumn("rank", F.row_number().over(w)).select("kind", "rank", "project_name", "pct",
                                                                    "change")


# -- cohorts -------------------------------------------------------------------------------

def cohort_roster(cohort: DataFrame, projects: DataFrame, current: DataFrame, year: int) -> DataFrame:
    names = cohort.where(F.col("project_name").isNotNull()).select("project_name").distinct()
    rows = projects.join(names, "project_name", "left_semi")
    first = F.struct("review_year", "project_id")
    spans = rows.groupBy("project_name").agg(
        F.min("review_year").alias("first_year"), F.max("review_year").alias("last_year"),
        F.count_distinct("review_year").alias("years_present"),
        F.min_by("ministry", first).alias("first_ministry"))
    budget = current.where(F.col("review_year") == year).join(names, "project_name", "left_semi") \
        .groupBy("project_name").agg(F.sum("initial").cast(MONEY_SUM).alias("budget_y"))
    return spans.join(budget, "project_name", "left")


def cohort_leaders(roster: DataFrame, current: DataFrame, n: int = 5) -> DataFrame:
    leaders = roster.orderBy(F.col("budget_y").desc_nulls_last(), "project_name").limit(n) \
        .select("project_name")
    return current.join(F.broadcast(leaders), "project_name", "left_semi") \
        .groupBy("project_name", "review_year").agg(F.sum("initial").cast(MONEY_SUM).alias("initial"))


def year_over_year(cohort_yearly: DataFrame) -> DataFrame:
    """Percent change from the previous listed year (one row per year, a small table)."""
    w = Window.orderBy("review_year")
    prev = F.lag("initial").over(w)
    return cohort_yearly.select(
        "review_year", "initial",
        F.when(prev > 0, 100 * (F.col("initial") - prev).cast("double") / prev.cast("double"))
        .alias("pct_change"))


# -- restatement history -------------------------------------------------------------------

def keyed_budgets(budgets: DataFrame, ministry_col: str = "ministry") -> DataFrame:
    """Budgets rows with the (ministry, name_key) key that links projects across years."""
    return budgets.withColumn("name_key", name_key(F.col("project_name"))) \
        .where(F.col(ministry_col).isNotNull() & F.col("name_key").isNotNull())


def budget_history(budgets: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    kb = keyed_budgets(budgets)
    if keys is not None:
        kb = kb.join(keys.select("ministry", "name_key"), ["ministry", "name_key"], "left_semi")
    # A key holds one project's restatements, a few dozen rows.
    order = Window.partitionBy("ministry", "name_key").orderBy("budget_year", "review_year", "project_id")
    return kb.select("ministry", "name_key", F.row_number().over(order).alias("seq"), "budget_year",
                     "review_year", "project_id", "initial")


def budget_jumps(history: DataFrame) -> DataFrame:
    """Adjacent restatements (seq - 1, seq) of one key whose initial budget jumps tenfold."""
    previous = F.lag("initial").over(Window.partitionBy("ministry", "name_key").orderBy("seq"))
    pairs = history.withColumn("prev_initial", previous) \
        .where((F.col("prev_initial") > 0) & (F.col("initial") > 0))
    ratio = F.try_divide(F.col("initial").cast("double"), F.col("prev_initial").cast("double"))
    sev = F.when((ratio > 1000) | (ratio < 0.001), "HIGH").when((ratio > 10) | (ratio < 0.1), "MEDIUM")
    return pairs.select("ministry", "name_key", "seq", "prev_initial", "initial",
                        ratio.alias("ratio"), sev.alias("severity"), "review_year") \
        .where(F.col("severity").isNotNull())


def project_continuity(budgets: DataFrame) -> DataFrame:
    """Continued, new and ended keys for each pair of consecutive loaded review years."""
    kb = keyed_budgets(budgets).select("ministry", "name_key", "review_year").distinct()
    years = kb.select("review_year").distinct()
    pairs = years.withColumn("next_year", F.lead("review_year").over(Window.orderBy("review_year")))
    pairs = F.broadcast(pairs.where(F.col("next_year").isNotNull()))
    earlier = kb.join(pairs, "review_year").select("ministry", "name_key",
                                                   F.col("review_year").alias("prev_year"),
                                                   F.lit(1).alias("in_prev"))
    later = kb.join(pairs.select(F.col("review_year").alias("prev_year"),
                                 F.col("next_year").alias("review_year")), "review_year") \
        .select("ministry", "name_key", "prev_year", F.lit(1).alias("in_next"))
    both = earlier.join(later, ["ministry", "name_key", "prev_year"], "full_outer")
    agg = both.groupBy("prev_year").agg(
        F.count_if(F.col("in_prev").isNotNull() & F.col("in_next").isNotNull()).alias("continued"),
        F.count_if(F.col("in_prev").isNull()).alias("new_keys"),
        F.count_if(F.col("in_next").isNull()).alias("ended"),
        F.count_if(F.col("in_prev").isNotNull()).alias("_earlier"))
    return agg.join(pairs.select(F.col("review_year").alias("prev_year"), "next_year"), "prev_year") \
        .select("prev_year", F.col("next_year").cast("int").alias("review_year"), "continued",
                "new_keys", "ended",
                F.when(F.col("_earlier") > 0, 100.0 * F.col("continued") / F.col("_earlier"))
                .alias("continued_pct"))


def present_every_year(budgets: DataFrame) -> DataFrame:
    kb = keyed_budgets(budgets)
    n = budgets.agg(F.count_distinct("review_year").alias("_all_years"))
    per = kb.groupBy("ministry", "name_key").agg(F.count_distinct("review_year").alias("_years"))
    return with_constants(per, n).where(F.col("_years") == F.col("_all_years")) \
        .select("ministry", "name_key")


# -- rankings ------------------------------------------------------------------------------

def top_payees_per_project(payees: DataFrame, n: int = 10) -> DataFrame:
    w = Window.partitionBy("review_year", "project_id").orderBy(
        F.col("amount").desc_nulls_last(), "block", "slot")
    return payees.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n) \
        .select("review_year", "project_id", F.col("rank").cast("int"), "block", "slot", "payee",
                "amount")


def largest_projects(current: DataFrame, n: int = 20, exclude: DataFrame | None = None) -> DataFrame:
    rows = current.where(F.col("initial").isNotNull())
    if exclude is not None:
        rows = rows.join(exclude.select("review_year", "project_id"), ["review_year", "project_id"],
                         "left_anti")
    w = Window.partitionBy("review_year").orderBy(F.col("initial").desc(), "project_id")
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "review_year", F.col("rank").cast("int"), "project_id", "project_name", "ministry", "initial")


def top_payees(payees: DataFrame, n: int = 20) -> DataFrame:
    totals = payees.groupBy("payee").agg(F.sum("amount").cast(MONEY_SUM).alias("total"),
                                         F.count(F.lit(1)).alias("rows"))
    top = totals.orderBy(F.col("total").desc_nulls_last(), "payee").limit(n)
    w = Window.orderBy(F.col("total").desc_nulls_last(), "payee")
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "payee", "total", "rows")


def category_shares(table: DataFrame, column: str, n: int | None = None) -> DataFrame:
    rows = table.where(F.col(column).isNotNull()).groupBy("review_year", F.col(column).cast("string")
                                                          .alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    totals = rows.groupBy("review_year").agg(F.sum("rows").alias("_all"))
    out = rows.join(totals, "review_year").withColumn("share", 100.0 * F.col("rows") / F.col("_all"))
    if n is not None:
        w = Window.partitionBy("review_year").orderBy(F.col("rows").desc(), "value")
        out = out.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return out.select("review_year", "value", "rows", "share")


def project_dossier(projects: DataFrame, current: DataFrame, top_payees_rows: DataFrame,
                    children: dict[str, DataFrame], name: str | None = None,
                    key: tuple[int, int] | None = None) -> DataFrame:
    """Per matching project: budget, execution ratio, top payee total and child row counts."""
    k = ["review_year", "project_id"]
    p = projects.select(*k, "project_name")
    if key is not None:
        p = p.where((F.col("review_year") == key[0]) & (F.col("project_id") == key[1]))
    else:
        p = p.where(_contains_ci(F.col("project_name"), name or ""))
    out = p.join(current.select(*k, "initial", "executed"), k, "left")
    tp = top_payees_rows.groupBy(*k).agg(F.sum("amount").cast(MONEY_SUM).alias("top10_payee_total"))
    out = out.join(tp, k, "left")
    for col_name, df in children.items():
        out = out.join(df.groupBy(*k).agg(F.count(F.lit(1)).alias(col_name)), k, "left") \
            .withColumn(col_name, F.coalesce(col_name, F.lit(0)).cast("long"))
    ratio = F.when(F.col("initial") > 0,
                   F.try_divide(F.col("executed").cast("double"), F.col("initial").cast("double")))
    return out.select(*k, "project_name", "initial", "executed", ratio.alias("execution_ratio"),
                      "top10_payee_total", *children.keys())


# -- per-project firsts and schema conformance ---------------------------------------------

def first_per_project(df: DataFrame, order: Sequence[str], skip_nulls: bool = False,
                      key: Sequence[str] = ("review_year", "project_id")) -> DataFrame:
    """One row per ``key``: the first row in ``order``, or with ``skip_nulls`` the first
    non-NULL value of every other column taken independently (they may come from
    different rows).  Groups are single projects, so each stays small.
    """
    key = list(key)
    if not skip_nulls:
        w = Window.partitionBy(*key).orderBy(*order)
        return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    rank = F.struct(*[F.col(c) for c in order])
    others = [c for c in df.columns if c not in key]
    return df.groupBy(*key).agg(*[
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), rank)).alias(c) for c in others])


def conform_schema(df: DataFrame, schema) -> DataFrame:
    """``df`` with exactly the fields of ``schema``, in its order: missing columns become
    typed NULLs, present ones are cast, extra ones are dropped."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)
