"""Reshaping review-sheet cells into the twelve linked review tables.

Plan, for any number of workbooks and years:

1. ``cells`` arrive deduplicated and hash-partitioned by source row
   ``(file, sheet, row)`` (see ``kohyo.sources.cells``).
2. The column catalog (one row per sheet column) is routed, its headers are
   cleaned and matched against the header rules; the result, the *spec*, names
   for each column the table, field, block and slot it feeds.  The spec grows
   with columns, not with rows, and is broadcast behind a row-count check.
3. Cells are joined to the spec, their values cleaned, and grouped into *slot
   records* ``(table, file, sheet, row, block, slot) -> [(position, field, value)]``.
   The grouping keys contain the row key, so this needs no shuffle of cells.
4. Each table is a projection of its slot records, joined to the numbered
   project rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kohyo.functions.headers import EVALUATION_HEADERS, SPEC_SCHEMA, header_spec_batches
from kohyo.functions.text import clean_column, is_blank_text
from kohyo.functions.values import blank, nonblank, parse_double, parse_number, parse_year
from kohyo.operators.routing import project_ids, route_sheets
from kohyo.session import fresh_output_dir
from kohyo.sources.cells import ROW_KEY, catalog_of, filled_rows, fixed_lookup, rows_of, small_lookup

COMMON_COLUMNS = ["sheet_type", "review_year", "project_id", "project_name", "ministry_order",
                  "policy_ministry", "ministry", "bureau", "department", "section", "office",
                  "team", "unit"]

TABLE_NAMES = ["organizations", "projects", "policies_laws", "subsidy_terms", "related_projects",
               "budgets", "budget_items", "evaluations", "payees", "expense_uses",
               "multi_year_contracts", "remarks"]

BUDGET_MEASURES = ["initial", "supplementary", "carried_in", "carried_out", "reserve", "total",
                   "executed"]


def field(name: str, first_nonblank: bool = False) -> Column:
    """Value of ``name`` in a slot record; with ``first_nonblank`` the first non-blank one."""
    if first_nonblank:
        return F.get(F.filter("cells", lambda c: (c["field"] == name) & ~blank(c["value"])), 0)["value"]
    # Spark compiles this look-up, but not a filter by a function.
    return F.get("cells.value", F.array_position("cells.field", name).cast("int") - 1)


def text(name: str) -> Column:
    return nonblank(field(name))


def resolve_ministry(raw: DataFrame, aliases: DataFrame, ministries: DataFrame,
                     raw_col: str = "raw_ministry") -> DataFrame:
    """Alias to canonical name, then the official order; unknown names stay with NULL order."""
    a = fixed_lookup(aliases.select(F.col("alias").alias("_alias"),
                                    F.col("ministry").alias("_canonical")).dropDuplicates(["_alias"]))
    m = fixed_lookup(ministries.select(F.col("ministry").alias("_mname"),
                                       F.col("ministry_order").cast("int").alias("ministry_order"))
                     .dropDuplicates(["_mname"]))
    return (
        raw.join(a, F.col(raw_col) == F.col("_alias"), "left")
        .withColumn("ministry", F.coalesce("_canonical", raw_col))
        .drop("_alias", "_canonical")
        .join(m, F.col("ministry") == F.col("_mname"), "left")
        .drop("_mname")
    )


class ReviewBuild:
    """The review tables of a set of cells, built lazily and shared between tables.

    ``cells`` is the output of ``cells_by_year``; ``repairs`` the ordered
    spelling rules.  Frames every table shares are written once to the shared
    checkpoint folder and read back; nothing stays cached in the session.
    ``tables`` names the tables that will be asked for (default: all), so that
    cells which feed only other tables are dropped at the first join.
    """

    def __init__(self, cells: DataFrame, repairs: Sequence[tuple[str, str]],
                 ministries: DataFrame, aliases: DataFrame, tagged: DataFrame | None = None,
                 tables: Sequence[str] | None = None):
        self.cells = cells
        # The same cells before deduplication, when available: per-column and per-row
        # summaries aggregate them inside each task instead of shuffling every cell.
        self.tagged = tagged if tagged is not None else cells
        self.repairs = list(repairs)
        self.ministries = ministries
        self.aliases = aliases
        self.tables = None if tables is None else {"common", *tables}

    @staticmethod
    def _stored(df: DataFrame, *folders: str) -> DataFrame:
        """Write a shared frame once, in one folder for each value of ``folders``, and read it back.

        The shared checkpoint folder survives executor loss. A checkpoint would
        keep the size estimate of the cells the frame came from; the files' own
        size lets Spark broadcast it when it is small, before any cell is shuffled.
        """
        path = fresh_output_dir(df.sparkSession, "frame")
        df.write.partitionBy(*folders).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    # -- catalog, routing and header rules --------------------------------------------------

    @cached_property
    def filled(self) -> DataFrame:
        """The filled rows of every column: one pass over the cells feeds the catalog and the source rows."""
        return self._stored(filled_rows(self.tagged))

    @cached_property
    def catalog(self) -> DataFrame:
        return self._stored(catalog_of(self.filled))

    @cached_property
    def source_rows(self) -> DataFrame:
        """Distinct (review_year, file, sheet, row): feeds routing and project IDs."""
        return self._stored(rows_of(self.filled))

    @cached_property
    def routes(self) -> DataFrame:
        # Derived from two materialised frames, so it is cheap to recompute where used.
        return route_sheets(self.source_rows, self.catalog)

    @cached_property
    def review_sheets(self) -> DataFrame:
        return (self.routes.where(F.col("sheet_type") == "review")
                          .select("review_year", "file", "sheet"))

    @cached_property
    def review_cells(self) -> DataFrame:
        sheets = small_lookup(self.review_sheets.select("file", "sheet"))
        return self.cells.join(sheets, ["file", "sheet"], "left_semi")

    @cached_property
    def headers(self) -> DataFrame:
        """Review-sheet columns with two sheet-level layout flags taken from the raw headers."""
        cat = self.catalog.join(self.review_sheets.select("file", "sheet"), ["file", "sheet"], "left_semi")
        w = Window.partitionBy("file", "sheet")
        raw = F.col("header")
        return (
            cat.withColumn("sheet_has_reiwa", F.max(raw.contains("令和")).over(w))
            .withColumn("sheet_group_payees",
                        F.max(raw.contains("支出先上位") & raw.contains("グループ")).over(w))
        )

    @cached_property
    def cleaned_headers(self) -> DataFrame:
        """(review_year, file, sheet, position, header, h): every review-sheet column, cleaned."""
        return self._stored(self.headers.select(
            "review_year", "file", "sheet", "position", "header",
            clean_column(F.col("header"), self.repairs).alias("h")))

    @cached_property
    def cleaned_review_cells(self) -> DataFrame:
        """Review-sheet cells with cleaned value and cleaned header (joined per column)."""
        heads = small_lookup(self.cleaned_headers.select("file", "sheet", "position",
                                                         F.col("h").alias("header")))
        return self.review_cells.select(
            "review_year", *ROW_KEY, "position",
            clean_column(F.col("value"), self.repairs).alias("value"),
        ).join(heads, ["file", "sheet", "position"], "left")

    @cached_property
    def spec(self) -> DataFrame:
        """(file, sheet, position) -> (tbl, field, block, slot), winners chosen per sheet."""
        matched = self.headers.select(
            "review_year", "file", "sheet", "position", "header", "sheet_has_reiwa",
            "sheet_group_payees",
        ).mapInPandas(header_spec_batches(self.repairs), SPEC_SCHEMA)
        w = Window.partitionBy("file", "sheet", "tbl", "field", "block", "slot")
        ranked = matched.withColumn("_first", F.min("position").over(w)) \
            .withColumn("_last", F.max("position").over(w))
        winner = (F.col("pick") == "each") | \
                 ((F.col("pick") == "first") & (F.col("position") == F.col("_first"))) | \
                 ((F.col("pick") == "last") & (F.col("position") == F.col("_last")))
        return self._stored(ranked.where(winner).drop("_first", "_last"))

    # -- slot records and project rows ------------------------------------------------------

    @cached_property
    def slots(self) -> DataFrame:
        """Slot records: per (table, source row, block, slot) the matched cells' cleaned values.

        The spec holds only review-sheet columns that some rule uses, so joining
        it first drops every other cell before the one shuffle of cell text.
        Cells are cleaned before it, because Spark forgets the partitioning by source
        row behind a Python step; the grouping into slots, keyed by a superset of
        that key, then needs no further shuffle. Repeated cells stand side by side
        in a sorted record, where all but the first are dropped. Records are stored
        by table, so each table reads only its own.
        """
        used = self.spec if self.tables is None else self.spec.where(F.col("tbl").isin(sorted(self.tables)))
        spec = small_lookup(used.select("file", "sheet", "position", "tbl", "field", "block", "slot"))
        matched = self.tagged.select("review_year", "file", "sheet", "row", "position", "value") \
            .join(spec, ["file", "sheet", "position"], "inner") \
            .withColumn("value", clean_column(F.col("value"), self.repairs)) \
            .repartition(*ROW_KEY)
        # Groups are found by sorting, which is fastest when the first key tells most of them apart.
        records = matched.groupBy("row", "slot", "block", "tbl", "file", "sheet", "review_year").agg(
            F.sort_array(F.collect_list(F.struct("position", "field", "value"))).alias("cells"))

        def first(cell: Column, i: Column) -> Column:
            before = F.get("cells", i - 1)
            return (i == 0) | (cell["position"] != before["position"]) | (cell["field"] != before["field"])

        repeated = F.size(F.array_distinct("cells.position")) < F.size("cells")
        return self._stored(records.select(
            "tbl", "review_year", *ROW_KEY, "block", "slot",
            F.when(repeated, F.filter("cells", first)).otherwise(F.col("cells")).alias("cells")), "tbl")

    def table_slots(self, tbl: str) -> DataFrame:
        if self.tables is not None and tbl not in self.tables:
            raise ValueError(f"this build reads the tables {sorted(self.tables)}, not {tbl}")
        return self.slots.where(F.col("tbl") == tbl)

    @cached_property
    def ids(self) -> DataFrame:
        review_rows = self.source_rows.join(small_lookup(self.review_sheets.select("file", "sheet")),
                                            ["file", "sheet"], "left_semi")
        return self._stored(project_ids(review_rows))

    @cached_property
    def common(self) -> DataFrame:
        """The shared columns of every table, keyed by source row, with ``file`` kept."""
        fields = self.table_slots("common").select(
            *ROW_KEY,
            text("project_name").alias("project_name"),
            text("raw_ministry").alias("raw_ministry"),
            text("account_type").alias("account_type"),
            *[text(f).alias(f) for f in ["bureau", "department", "section", "office", "team", "unit"]],
        )
        rows = self.ids.join(fields, ROW_KEY, "left")
        resolved = resolve_ministry(rows, self.aliases, self.ministries)
        return self._stored(resolved.select(
            F.lit("レビューシート").alias("sheet_type"), "review_year", "project_id", "project_name",
            "ministry_order", F.col("ministry").alias("policy_ministry"), "ministry",
            "bureau", "department", "section", "office", "team", "unit",
            "raw_ministry", "account_type", *ROW_KEY,
        ))

    def _with_project(self, records: DataFrame, *cols: str) -> DataFrame:
        base = self.common.select(*ROW_KEY, "review_year", "project_id", *cols)
        return records.drop("review_year").join(base, ROW_KEY, "inner")

    # -- the twelve tables ---------------------------------------------------------------

    def common_columns(self) -> DataFrame:
        return self.common.select(*COMMON_COLUMNS)

    def organizations(self) -> DataFrame:
        f = self.table_slots("organizations").select(
            *ROW_KEY, text("other_bureau").alias("other_bureau"),
            text("other_section").alias("other_section"), text("author").alias("author"))
        return self.common.join(f, ROW_KEY, "left").select(
            "review_year", "project_id", "project_name", "ministry", "ministry_order",
            F.lit(1).alias("seq"), "other_bureau", "other_section", "author")

    def projects(self) -> DataFrame:
        legacy = F.concat_ws("-", *[text(f"legacy_{i}") for i in range(1, 6)])
        f = self.table_slots("projects").select(
            *ROW_KEY,
            *[text(c).alias(c) for c in ["purpose", "issues", "summary", "summary_url", "category",
                                         "major_expense", "method", "subsidy_text"]],
            F.when(legacy != "", legacy).alias("legacy_number"),
            parse_year(text("start_year")).alias("start_year"),
            text("start_unknown").alias("start_unknown"),
            parse_year(text("end_year")).alias("end_year"),
            text("no_end").alias("no_end"),
        )
        return self.common.join(f, ROW_KEY, "left").select(
            "review_year", "project_id", "project_name", "ministry", "purpose", "issues", "summary",
            "summary_url", "category", "major_expense", "method", "subsidy_text", "legacy_number",
            "start_year", "start_unknown", "end_year", "no_end")

    def policies_laws(self) -> DataFrame:
        s = self.table_slots("policies_laws").select(
            *ROW_KEY, text("policy").alias("policy"), text("measure").alias("measure"),
            text("policy_url").alias("policy_url"), text("law").alias("law"), text("plan").alias("plan"))
        law = F.col("law")
        name_end = F.regexp_extract(law, r"^(.*?)(\(|第[0-9]+条)", 1)
        has_cut = law.rlike(r"\(|第[0-9]+条")
        law_name = F.trim(F.when(has_cut, name_end).otherwise(law))

        # Article, paragraph and item follow the citation; the law number in parentheses
        # (which itself reads 第N号) is taken out before looking for them.
        citation = F.regexp_replace(law, r"\([^)]*\)", "")

        def part(p, text=citation):
            v = F.regexp_extract(text, p, 1)
            return F.when(v != "", v)

        url = r"https?://[^\s、。]+"
        plan_url = F.regexp_extract(F.col("plan"), url, 0)
        plan_name = F.trim(F.regexp_replace(F.col("plan"), url, ""))
        out_fields = ["policy", "measure", "policy_url", "law_name", "law_number", "article",
                      "paragraph", "item", "plan_name", "plan_url"]

        def kind(name: str, keep: Column, **values: Column) -> Column:
            cols = [values.get(f, F.lit(None).cast("string")).alias(f) for f in out_fields]
            return F.struct(F.lit(name).alias("kind"), keep.alias("keep"), *cols)

        kinds = F.array(
            kind("policy", F.col("policy").isNotNull(), policy=F.col("policy"),
                 measure=F.col("measure"), policy_url=F.col("policy_url")),
            kind("law", law.isNotNull(), law_name=F.when(law_name != "", law_name),
                 law_number=part(r"\(([^)]*)\)", law), article=part(r"第([0-9]+)条"),
                 paragraph=part(r"第([0-9]+)項"), item=part(r"第([0-9]+)号")),
            kind("plan", F.col("plan").isNotNull(), plan_name=F.when(plan_name != "", plan_name),
                 plan_url=F.when(plan_url != "", plan_url)),
        )
        rows = s.select(*ROW_KEY, F.inline(F.filter(kinds, lambda k: k["keep"])))
        return self._with_project(rows).select(
            "review_year", "project_id", "kind", "policy", "measure", "policy_url", "law_name",
            "law_number", "article", "paragraph", "item", "plan_name", "plan_url")

    def subsidy_terms(self) -> DataFrame:
        """Who is subsidised, at what rate and up to what amount, from one free-text field.

        A label says what follows it, up to the next label. What stands before the
        first label is read clause by clause: a fraction, percentage or fixed sum
        is a rate, a yen amount is a cap, and anything else describes the target.
        A comma between digits belongs to the number.
        """
        link = r"https?://[!-~]*[A-Za-z0-9/=_-]"  # visible ASCII characters, without punctuation at the end
        space = r"\s、。,;；"
        labels = {"target": rf"補助対象[^:{space}]*:", "rate": "補助率:", "cap": "(?:補助)?上限額?:"}
        contents = {"rate": r"[0-9]/[0-9]|[0-9]%|定額", "cap": r"[0-9](?:億|万|千|百)*円"}
        until_next = rf"(.*?)(?={'|'.join(labels.values())}|$)"
        s = self.table_slots("subsidy_terms").select(*ROW_KEY, text("subsidy_text").alias("t")) \
            .where(F.col("t").isNotNull()) \
            .withColumn("joined", F.regexp_replace(F.regexp_replace("t", link, " "), r"\s*[:：]\s*", ":"))
        clauses = F.filter(F.split(F.regexp_extract("joined", "^" + until_next, 1), r"[\s、。;；]+|(?<![0-9]),|,(?![0-9])"), lambda c: c != "")

        def told(name: str) -> Column:
            """What the labels of this kind say, or without any the clauses of this kind, in their order."""
            labelled = F.transform(F.regexp_extract_all("joined", F.lit(labels[name] + until_next), F.lit(1)),
                                   lambda part: F.regexp_replace(part, rf"^[{space}]+|[{space}]+$", ""))
            kind = lambda c: F.coalesce(*[F.when(c.rlike(p), k) for k, p in contents.items()], F.lit("target"))
            found = F.when(F.size(labelled) > 0, labelled).otherwise(F.filter("clauses", lambda c: kind(c) == name))
            value = F.array_join(found, " ")
            return F.when(value != "", value).alias(name)

        url = F.regexp_extract("t", link, 0)
        parsed = s.select(*ROW_KEY, "joined", F.when(url != "", url).alias("url"), clauses.alias("clauses")) \
            .select(*ROW_KEY, told("target"), told("rate"), told("cap"), "url")
        return self._with_project(parsed).select(
            "review_year", "project_id", F.lit(1).alias("seq"), "target", "rate", "cap", "url")

    def related_projects(self) -> DataFrame:
        s = self.table_slots("related_projects").select(
            *ROW_KEY, F.get(F.col("cells"), 0)["position"].alias("_pos"),
            F.col("block").alias("relation"), text("related_id").alias("related_id")) \
            .where(F.col("related_id").isNotNull())
        w = Window.partitionBy(*ROW_KEY).orderBy("_pos")
        return self._with_project(s.withColumn("seq", F.row_number().over(w))).select(
            "review_year", "project_id", F.col("seq").cast("int"), "related_id", "relation")

    def budgets(self) -> DataFrame:
        # As one generated row, the figures are parsed once and not again by the filter below.
        figures = F.struct(*[parse_number(field(m)).alias(m) for m in BUDGET_MEASURES],
                           parse_double(field("execution_rate")).alias("execution_rate"))
        s = self.table_slots("budgets").select(*ROW_KEY, F.col("slot").alias("budget_year"), F.inline(F.array(figures)))
        nonzero = [F.coalesce(F.col(m) != 0, F.lit(False)) for m in [*BUDGET_MEASURES, "execution_rate"]]
        kept = s.where(F.greatest(*[c.cast("int") for c in nonzero]) == 1)
        return self._with_project(kept, "project_name", "ministry", "account_type").select(
            "review_year", "project_id", "project_name", "ministry", "budget_year", "account_type",
            *BUDGET_MEASURES, "execution_rate")

    def budget_items(self) -> DataFrame:
        vals = {f: field(f, first_nonblank=True) for f in ["heading", "item", "initial", "requested"]}
        s = self.table_slots("budget_items").select(
            *ROW_KEY, "slot",
            nonblank(vals["heading"]).alias("heading"), nonblank(vals["item"]).alias("item"),
            parse_number(vals["initial"]).alias("initial"),
            parse_number(vals["requested"]).alias("requested"),
            (~blank(vals["heading"]) | ~blank(vals["item"]) | ~blank(vals["initial"])
             | ~blank(vals["requested"])).alias("keep"),
        ).where("keep")
        w = Window.partitionBy(*ROW_KEY).orderBy("slot")
        return self._with_project(s.withColumn("seq", F.row_number().over(w)), "account_type").select(
            "review_year", "project_id", F.col("seq").cast("int"), "account_type", "heading", "item",
            "initial", "requested")

    def evaluations(self) -> DataFrame:
        years = self.spec.where(F.col("tbl") == "evaluations").select("review_year").distinct()

        def keep_dash(c: Column) -> Column:
            return F.when(~is_blank_text(c), c)

        s = self.table_slots("evaluations").select(
            *ROW_KEY, *[keep_dash(field(f)).alias(f) for f in EVALUATION_HEADERS])
        base = self.common.join(years, "review_year", "left_semi")
        return base.join(s, ROW_KEY, "left").select(
            "review_year", "project_id", *EVALUATION_HEADERS.keys())

    def payees(self) -> DataFrame:
        payee = field("payee")
        s = self.table_slots("payees").where(~blank(payee) & (F.trim(payee) != "N/A")).select(
            *ROW_KEY, "block", "slot", nonblank(payee).alias("payee"),
            text("corporate_number").alias("corporate_number"), text("work").alias("work"),
            parse_number(field("amount")).alias("amount"),
            text("contract_method").alias("contract_method"),
            parse_double(field("bidders")).alias("bidders"),
            parse_double(field("award_rate")).alias("award_rate"),
            text("single_bid_reason").alias("single_bid_reason"),
        )
        return self._with_project(s).select(
            "review_year", "project_id", "block", "slot", "payee", "corporate_number", "work",
            "amount", "contract_method", "bidders", "award_rate", "single_bid_reason")

    def expense_uses(self) -> DataFrame:
        e, u, a = field("expense"), field("use"), field("amount")
        s = self.table_slots("expense_uses").where(~blank(e) | ~blank(u) | ~blank(a)).select(
            *ROW_KEY, "block", "slot", nonblank(e).alias("expense"), nonblank(u).alias("use"),
            parse_number(a).alias("amount"))
        w = Window.partitionBy(*ROW_KEY).orderBy("block", "slot")
        return self._with_project(s.withColumn("seq", F.row_number().over(w))).select(
            "review_year", "project_id", F.col("seq").cast("int"), "block", "expense", "use", "amount")

    def multi_year_contracts(self) -> DataFrame:
        def filled(c: Column) -> Column:
            return c.isNotNull() & (c != "")

        b, c, a = field("block"), field("contractor"), field("amount")
        s = self.table_slots("multi_year_contracts").where(filled(b) | filled(c) | filled(a)).select(
            *ROW_KEY, "slot", nonblank(b).alias("block"), nonblank(c).alias("contractor"),
            text("corporate_number").alias("corporate_number"), text("work").alias("work"),
            parse_number(a).alias("amount"), text("contract_method").alias("contract_method"),
            parse_double(field("bidders")).alias("bidders"),
            parse_double(field("award_rate")).alias("award_rate"),
            text("single_bid_reason").alias("single_bid_reason"))
        w = Window.partitionBy(*ROW_KEY).orderBy("slot")
        return self._with_project(s.withColumn("seq", F.row_number().over(w))).select(
            "review_year", "project_id", F.col("seq").cast("int"), "block", "contractor",
            "corporate_number", "work", "amount", "contract_method", "bidders", "award_rate",
            "single_bid_reason")

    def remarks(self) -> DataFrame:
        s = self.table_slots("remarks").select(
            *ROW_KEY, text("remarks_main").alias("r"), text("other_findings").alias("o"))
        r, o = F.col("r"), F.col("o")
        joined = F.when(r.isNotNull() & o.isNotNull(),
                        F.concat(r, F.lit("\n\n【その他の指摘事項】\n"), o)).otherwise(F.coalesce(r, o))
        return self.common.join(s, ROW_KEY, "left").select(
            "review_year", "project_id", joined.alias("remarks"))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)()
