"""Analyses over all releases: the review workbooks of every year and the newer release.

The newer release counts as one more review year. Projects link across releases
by ministry and name; payees by corporate number, else by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kohyo.functions.values import MONEY_SUM, blank, parse_double
from kohyo.operators.analysis import keyed_budgets
from kohyo.operators.published import BUDGET_AMOUNTS
from kohyo.operators.reshape import resolve_ministry
from kohyo.session import stored

PROJECT = ["ministry", "name_key"]
MEASURES = [name for _, name in BUDGET_AMOUNTS]


def budgets_of_all_releases(budgets: DataFrame, published: DataFrame, review_year: int,
                            aliases: DataFrame, ministries: DataFrame) -> DataFrame:
    """Budget rows keyed by (ministry, name_key), the newer release's rows under ``review_year``.

    Equal rows of the newer release count once; rows without a ministry or a name are left out.
    """
    columns = ["review_year", "ministry", "project_name", "budget_year", *MEASURES, "execution_rate"]
    newer = resolve_ministry(published.dropDuplicates().withColumnRenamed("ministry", "raw_ministry"), aliases, ministries)
    return keyed_budgets(budgets.select(*columns).unionByName(
        newer.withColumn("review_year", F.lit(review_year)).select(*columns)))


def budget_time_series(releases: DataFrame) -> DataFrame:
    """Per project and budget year the figures of the latest review that reports it, and the first planned sum.

    Rows of one review and budget year are added up, since projects may share a
    name. A figure that the latest review leaves out stays NULL, so a series
    never mixes reviews within a year.
    """
    filled = F.greatest(*[F.coalesce(F.col(m) != 0, F.lit(False)).cast("int") for m in [*MEASURES, "execution_rate"]])
    figures = ["initial", "total", "executed"]
    told = (releases.where(F.col("budget_year").isNotNull() & (filled == 1))
            .groupBy(*PROJECT, "budget_year", "review_year").agg(*[F.sum(m).cast(MONEY_SUM).alias(m) for m in figures]))
    return told.groupBy(*PROJECT, "budget_year").agg(
        F.max(F.struct("review_year", *figures)).alias("latest"), F.count("*").alias("reviews"),
        F.min(F.struct("review_year", "initial")).alias("first")).select(
        *PROJECT, "budget_year", F.col("latest.review_year").alias("source_year"), "latest.initial", "latest.total",
        "latest.executed", "reviews", F.col("first.initial").alias("first_initial"))


# -- renamed projects ----------------------------------------------------------------------

def compared_name(name):
    """A name as similarity sees it: without parts in parentheses and without white space."""
    return F.regexp_replace(F.regexp_replace(name, r"\([^)]*\)", ""), r"(?U)\s+", "")


def _rarest_first(*sides: DataFrame) -> list[DataFrame]:
    """The sides with ``letters``: the characters of ``bare``, the rarest of all sides first, repeated ones numbered."""
    before = lambda i: F.substring("bare", F.lit(1), i)
    nth = lambda c, i: F.length(before(i)) - F.length(F.replace(before(i), c, F.lit("")))
    # A name of one character gets a second one, so that every name has two.
    letter = F.transform(F.split(F.rpad("bare", F.greatest(F.length("bare"), F.lit(2)), F.lit(" ")), ""),
                         lambda c, i: F.concat(c, nth(c, i).cast("string")))
    sides = [stored(side.withColumn("id", F.monotonically_increasing_id()).withColumn("letter", letter), "names") for side in sides]
    single = [side.select("id", F.explode("letter").alias("letter")) for side in sides]
    often = stored(reduce(DataFrame.unionByName, single).groupBy("letter").agg(F.count("*").alias("n")), "letters")
    ordered = [letters.join(often, "letter").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "letter"))).alias("letters")) for letters in single]
    return [stored(side.drop("letter").join(order.withColumn("letters", F.col("letters.letter")), "id").drop("id"), "names")
            for side, order in zip(sides, ordered)]


def _pairs_of_letters(size: int):
    """All pairs among a name's rarest characters, as many as names more than 1 - 1/size alike need."""
    rare = F.slice("letters", F.lit(1), (F.ceil(F.length("bare") / size) + 1).cast("int"))
    return F.explode(F.flatten(F.transform(rare, lambda a, i: F.transform(F.slice(rare, i + 2, F.size("letters")), lambda b: F.concat(a, b)))))


def most_similar(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, left_name, right_name, similarity``: for each left name its best partner above 0.5, if any.

    Similarity is one minus the edit distance over the length L of the longer
    name. Names more than 1 - 1/g alike differ by fewer than L / g edits, so they
    share all but that many characters. With all characters in one order, rarest
    first, two of the shared ones are among the first ceil(L / g) + 1 of either
    name. Only names that share such a pair are compared; endings that nearly all
    names have bring none together. Close partners come first (g = 4): whoever finds
    one has the best, and only the other names are compared more loosely (g = 2).
    """
    named = lambda df, name: df.select(*keys, F.col("name").alias(name), compared_name(F.col("name")).alias("bare")).where("bare <> ''")
    open_, partners = _rarest_first(named(left, "left_name"), named(right, "right_name"))
    found = []
    for size in (4, 2):
        ours = open_.select(*keys, "left_name", F.col("bare").alias("l"), _pairs_of_letters(size).alias("pair"))
        theirs = partners.select(*keys, "right_name", F.col("bare").alias("r"), _pairs_of_letters(size).alias("pair"))
        best = (ours.join(theirs, [*keys, "pair"]).withColumn("longest", F.greatest(F.length("l"), F.length("r")))
                .withColumn("edits", F.expr(f"levenshtein(l, r, cast(ceil(longest / {size}) - 1 as int))"))
                .where("edits >= 0")  # -1: more edits than allowed
                .groupBy(*keys, "left_name").agg(F.min(F.struct((F.col("edits") / F.col("longest")).alias("part"), "right_name", "edits", "longest")).alias("best"))
                .select(*keys, "left_name", "best.right_name", F.expr("1 - best.edits / best.longest").alias("similarity")))
        found.append(stored(best, "similar-names"))
        open_ = open_.join(found[-1], [*keys, "left_name"], "left_anti")
    return reduce(DataFrame.unionByName, found)


def renamed_projects(releases: DataFrame) -> DataFrame:
    """Each project that ends between two adjacent reviews, with the most similar new name of its ministry.

    Without a name more than half alike, ``new_name`` and ``similarity`` are NULL.
    """
    seen = stored(releases.select("review_year", *PROJECT).distinct(), "projects-seen")
    following = Window.orderBy("review_year")  # one row per review year
    years = (seen.select("review_year").distinct().withColumn("next_year", F.lead("review_year").over(following))
             .where("next_year is not null").select(F.col("review_year").alias("prev_year"), "next_year"))
    earlier = seen.withColumnRenamed("review_year", "prev_year").join(F.broadcast(years), "prev_year")
    later = seen.withColumnRenamed("review_year", "next_year").join(F.broadcast(years), "next_year")
    key = ["prev_year", "next_year", *PROJECT]
    ended = earlier.join(later, key, "left_anti").withColumnRenamed("name_key", "name")
    new = later.join(earlier, key, "left_anti").withColumnRenamed("name_key", "name")
    match = most_similar(ended, new, ["prev_year", "next_year", "ministry"]).withColumnRenamed("left_name", "name")
    return ended.join(match, ["prev_year", "next_year", "ministry", "name"], "left").select(
        "prev_year", F.col("next_year").alias("review_year"), "ministry", F.col("name").alias("old_name"),
        F.col("right_name").alias("new_name"), "similarity")


def project_successors(releases: DataFrame, renamed: DataFrame) -> DataFrame:
    """For every project and review year, the last review year and name to which it leads.

    A project leads to the same key in the next review, else to its new name.
    The reviews are followed from the newest back, one join for each, so a chain
    of any length costs no more than its years.
    """
    seen = stored(releases.select("review_year", *PROJECT).distinct(), "projects-seen")
    years = sorted((row.review_year for row in seen.select("review_year").distinct().collect()), reverse=True)  # one row per review year
    found = done = None
    for year in years:
        here = seen.where(F.col("review_year") == year)
        if done is not None:
            moved = renamed.where((F.col("prev_year") == year) & F.col("new_name").isNotNull()).select("ministry", F.col("old_name").alias("name_key"), "new_name")
            after = done.select("ministry", F.col("name_key").alias("next_name"), F.lit(True).alias("goes_on"), "last_year", "last_name", "renames")
            same = here.join(after.select("ministry", F.col("next_name").alias("name_key"), "goes_on"), PROJECT, "left")
            step = same.join(moved, PROJECT, "left").withColumn("next_name", F.when(F.col("goes_on"), F.col("name_key")).otherwise(F.col("new_name")))
            here = step.drop("goes_on").join(after.drop("goes_on"), ["ministry", "next_name"], "left").withColumn(
                "renames", F.col("renames") + F.when(F.col("next_name") != F.col("name_key"), 1).otherwise(0))
        else:
            here = here.withColumns({"last_year": F.lit(None).cast("int"), "last_name": F.lit(None).cast("string"), "renames": F.lit(None).cast("int")})
        done = stored(here.select("review_year", *PROJECT, F.coalesce("last_year", "review_year").alias("last_year"),
                           F.coalesce("last_name", "name_key").alias("last_name"), F.coalesce("renames", F.lit(0)).alias("renames")), "successors")
        found = done if found is None else found.unionByName(done)
    newest = years[0] if years else None
    return (found if found is not None else seen.selectExpr("*", "review_year as last_year", "name_key as last_name", "0 as renames")).withColumn(
        "current", F.col("last_year") == F.lit(newest))


# -- payees --------------------------------------------------------------------------------

def payments_of_all_releases(payees: DataFrame, published: DataFrame, review_year: int) -> DataFrame:
    """``review_year, project, name, number, amount, bidders, award_rate, raw_ministry``, one row per payment.

    ``number`` is the corporate number where it is valid: thirteen digits, kept as
    text. Equal rows of the newer release count once; unnamed payees are left out.
    """
    number = F.when(F.col("corporate_number").rlike("^[0-9]{13}$"), F.col("corporate_number")).alias("number")
    sheets = payees.select("review_year", F.col("project_id").cast("string").alias("project"), F.col("payee").alias("name"), number,
                           "amount", "bidders", "award_rate", F.lit(None).cast("string").alias("raw_ministry"))
    named = ~blank(F.col("payee_name")) & (F.trim("payee_name") != "N/A")
    newer = published.dropDuplicates().where(named).select(
        F.lit(review_year).alias("review_year"), F.col("project_code").alias("project"), F.col("payee_name").alias("name"), number,
        "amount", parse_double(F.col("bidder_count")).alias("bidders"),
        (parse_double(F.col("winning_bid_ratio")) * 100).alias("award_rate"), F.col("ministry_name").alias("raw_ministry"))
    return sheets.unionByName(newer)


def payee_identities(payments: DataFrame) -> DataFrame:
    """``name, number, payee_id``: who stands behind each spelling.

    A payment's own number identifies its payee; without one, the number of the
    same name's other payments does, if they all carry the same; else the name.
    """
    spelled = payments.groupBy("name", "number").agg(F.count("*").alias("payments"))
    only = spelled.groupBy("name").agg(F.when(F.min("number") == F.max("number"), F.min("number")).alias("only_number"))
    return spelled.join(only, "name").select("name", "number", F.coalesce("number", "only_number", "name").alias("payee_id"), "payments")


def payee_register(payments: DataFrame) -> DataFrame:
    """What each payee received per review year, under the name that most of its payments carry.

    Payments are added up per spelling and project before they move, so a payee
    with very many payments is a few rows by then.
    """
    identities = payee_identities(payments)
    usual = (identities.groupBy("payee_id", "name").agg(F.sum("payments").alias("payments"))
             .groupBy("payee_id").agg(F.min(F.struct((-F.col("payments")).alias("most"), "name")).alias("usual"))
             .select("payee_id", F.col("usual.name").alias("payee_name")))
    summed = payments.groupBy("review_year", "project", "name", "number").agg(
        F.count("*").alias("payments"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
    same = (F.col("s.name") == F.col("i.name")) & F.col("s.number").eqNullSafe(F.col("i.number"))
    per_year = (summed.alias("s").join(identities.alias("i"), same).groupBy("payee_id", "review_year").agg(
        F.count_distinct("s.name").alias("names"), F.sum("s.payments").alias("payments"),
        F.count_distinct("project").alias("projects"), F.sum("amount").cast(MONEY_SUM).alias("amount")))
    return per_year.join(usual, "payee_id").select("payee_id", "review_year", "payee_name", "names", "payments", "projects", "amount")


def payment_ministries(payments: DataFrame, common: DataFrame, aliases: DataFrame, ministries: DataFrame) -> DataFrame:
    """Payments with the ministry of their project; those without one are left out."""
    projects = common.select("review_year", F.col("project_id").cast("string").alias("project"), F.col("ministry").alias("project_ministry"))
    known = payments.join(projects, ["review_year", "project"], "left").withColumn("raw_ministry", F.coalesce("raw_ministry", "project_ministry"))
    return resolve_ministry(known, aliases, ministries).where(F.col("ministry").isNotNull())


def single_bid_report(payments: DataFrame) -> DataFrame:
    """Per ministry and review year: contracts with a known number of bidders, and those with only one."""
    single = F.col("bidders") == 1
    amount = lambda only: F.sum(F.when(only, F.col("amount"))).cast(MONEY_SUM)
    return payments.where("bidders >= 1").groupBy("review_year", "ministry").agg(
        F.count("*").alias("contracts"), F.count_if(single).alias("single"), (100.0 * F.count_if(single) / F.count("*")).alias("single_pct"),
        amount(F.lit(True)).alias("amount"), amount(single).alias("single_amount"),
        F.avg(F.when(single, F.col("award_rate"))).alias("single_award_rate"), F.avg(F.when(~single, F.col("award_rate"))).alias("other_award_rate"))


def payee_concentration(payments: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per ministry and review year, how far its spending depends on few payees.

    ``payments`` tell who the payees are, ``contracts`` are those with a ministry.
    ``payees_80`` is the fewest payees that together receive 80 percent. Payees
    with equal totals are ranked as one row.
    """
    group = ["review_year", "ministry"]
    same = (F.col("s.name") == F.col("i.name")) & F.col("s.number").eqNullSafe(F.col("i.number"))
    spelled = contracts.where("amount > 0").groupBy(*group, "name", "number").agg(F.sum("amount").cast(MONEY_SUM).alias("amount"))
    totals = stored(spelled.alias("s").join(payee_identities(payments).alias("i"), same)
                    .groupBy(*group, "payee_id").agg(F.sum("s.amount").cast(MONEY_SUM).alias("total")), "payee-totals")
    total = F.col("total").cast("double")
    whole = totals.groupBy(*group).agg(
        F.count("*").alias("payees"), F.sum("total").cast(MONEY_SUM).alias("amount"), F.sum(total * total).alias("squares"),
        F.min(F.struct((-F.col("total")).alias("most"), "payee_id")).alias("top"))
    so_far = Window.partitionBy(*group).orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (totals.groupBy(*group, "total").agg(F.count("*").alias("n"))
              .withColumns({"ranked": F.sum("n").over(so_far), "paid": F.sum(F.col("n") * F.col("total")).over(so_far).cast(MONEY_SUM)}))
    # The first total with which 80 percent are reached; of its payees only as many count as are needed.
    reached = (ranked.join(whole, group).where("5 * paid >= 4 * amount and 5 * (paid - n * total) < 4 * amount")
               .withColumns({"over": (5 * F.col("paid") - 4 * F.col("amount")).cast(MONEY_SUM), "step": (5 * F.col("total")).cast(MONEY_SUM)})
               .withColumn("spare", ((F.col("over") - F.col("over") % F.col("step")) / F.col("step")).cast("long")))
    amount = F.col("amount").cast("double")
    return reached.select(*group, "payees", "amount", F.col("top.payee_id").alias("top_payee"),
                          (-100 * F.col("top.most").cast("double") / amount).alias("top_pct"), (F.col("ranked") - F.col("spare")).alias("payees_80"),
                          (10000 * F.col("squares") / (amount * amount)).alias("concentration"))


# -- what followed a verdict ---------------------------------------------------------------

def review_outcomes(evaluations: DataFrame, projects: DataFrame, releases: DataFrame) -> DataFrame:
    """Per review year and verdict: projects still there in the next review, and how their initial budgets changed.

    Budgets are compared where the time series has them for the review year and the year after.
    """
    seen = stored(releases.select("review_year", *PROJECT).distinct(), "projects-seen")
    years = (seen.select("review_year").distinct().withColumn("next_year", F.lead("review_year").over(Window.orderBy("review_year")))
             .where("next_year is not null"))  # one row per review year
    judged = (keyed_budgets(evaluations.where("verdict <> '-'").select("review_year", "project_id", "verdict")
                            .join(projects.select("review_year", "project_id", "ministry", "project_name"), ["review_year", "project_id"]))
              .select("review_year", *PROJECT, "verdict").distinct().join(F.broadcast(years), "review_year"))
    later = seen.select(F.col("review_year").alias("next_year"), *PROJECT, F.lit(True).alias("continued"))
    initial = stored(budget_time_series(releases).where("initial is not null").select(*PROJECT, "budget_year", "initial"), "initial-budgets")
    told = initial.select(*PROJECT, F.col("budget_year").alias("review_year"), F.col("initial").alias("old")).join(
        initial.select(*PROJECT, (F.col("budget_year") - 1).alias("review_year"), F.col("initial").alias("new")), [*PROJECT, "review_year"])
    rows = judged.join(later, ["next_year", *PROJECT], "left").join(told.withColumn("continued", F.lit(True)), [*PROJECT, "review_year", "continued"], "left")
    before, after = F.col("before").cast("double"), F.col("after").cast("double")
    return rows.groupBy("review_year", "verdict", "next_year").agg(
        F.count("*").alias("projects"), F.count("continued").alias("continued"), (100.0 * F.count("continued") / F.count("*")).alias("continued_pct"),
        F.count("old").alias("compared"), F.count_if(F.col("new") < F.col("old")).alias("cut"),
        F.count_if(F.col("new") > F.col("old")).alias("raised"), F.sum("old").cast(MONEY_SUM).alias("before"), F.sum("new").cast(MONEY_SUM).alias("after"),
    ).withColumn("change_pct", F.when(F.col("before") > 0, 100 * (after - before) / before))
