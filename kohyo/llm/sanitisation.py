"""Personal data and the terms that give it away, with built-in Spark functions only.

Identifiers (e-mail and IP addresses, card and phone numbers) are found by
pattern. The corpus then tells which ordinary terms reveal one of them: a term
that nearly always stands in a text with the same identifier discloses it even where the
identifier itself is missing. Disclosure is the pointwise mutual information of
term and identifier over the identifier's own information content. Terms above
one threshold are generalised, above a higher one removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kohyo.llm.common import broadcast_if_small, read_table, stored, texts_of

SUPPORT = 3       # different texts in which a term must stand together with an identifier
GENERALISE = 0.8  # disclosure from which a term is generalised
REMOVE = 0.95     # disclosure from which it is removed
TERM = r"\p{L}{3,}"

# Kind, cheap test that every match passes, pattern. A match starts where a run of its first
# characters starts or where the last match ended, so long runs are scanned once.
KINDS = [
    ("email", r"@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", r"[0-9]\.[0-9]++\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"),
    ("card", r"[0-9](?:[\x20-]?[0-9]){13}", r"[0-9](?:[\x20-]?[0-9])++"),
    ("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
]
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _placed(pattern: Column) -> Column:
    """``start, value`` of every match in column ``text``, in code points.

    The text between matches and the matches themselves alternate, so a match
    starts after the lengths of all that came before it.
    """
    lengths = lambda parts: F.transform(parts, F.length)
    found = F.struct(F.regexp_extract_all("text", pattern, F.lit(0)).alias("values"),
                     lengths(F.split("text", pattern, -1)).alias("gaps"))
    add = lambda total, length: total + length

    def spans(f: Column) -> Column:
        sizes = lengths(f["values"])
        return F.transform(f["values"], lambda value, i: F.struct(
            (F.aggregate(F.slice(f["gaps"], 1, i + 1), F.lit(0), add)
             + F.aggregate(F.slice(sizes, 1, i), F.lit(0), add)).alias("start"), value.alias("value")))

    return F.flatten(F.transform(F.array(found), spans))


def _matches(rank: int, kind: str, test: str, pattern: str) -> Column:
    """Valid matches of one kind in column ``text``, with code-point positions."""
    valid = F.filter(_placed(F.lit(pattern)), lambda s: _valid(kind, s["value"]))
    rows = F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                                                 (s["start"] + F.length(s["value"])).alias("end"), s["value"].alias("value")))
    quick = F.contains("text", F.lit(test)) if len(test) == 1 else F.col("text").rlike(test)
    return F.when(quick, rows).otherwise(F.array().cast(SPANS))


def identifiers(docs: DataFrame) -> DataFrame:
    """``doc_id, text, spans``: the identifiers of every whole text, by start, then in the order of KINDS."""
    found = F.array_sort(F.concat(*[_matches(rank, *kind) for rank, kind in enumerate(KINDS)]))
    return texts_of(docs).select("doc_id", "text", found.alias("spans"))


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``term, disclosure`` of the terms that give an identifier away, from counts over the whole corpus.

    A term is a word of three letters or more, lower-cased, outside identifiers.
    Equal texts count once, so copies of a document add no evidence. Of N different
    texts, ``n_term`` hold the term, ``n_entity`` the identifier and ``n_both`` both;
    disclosure is ``log(N * n_both / (n_term * n_entity)) / log(N / n_entity)``.
    """
    hashed = stored(texts_of(docs).select("doc_id", F.xxhash64("text").alias("hash")), "text-hashes")
    groups = stored(hashed.groupBy("hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "equal-texts")
    copies = stored(hashed.join(broadcast_if_small(groups), "hash").where("doc_id <> first").select("doc_id", F.lit(True).alias("copy")), "copies")

    def once(rows: DataFrame) -> DataFrame:
        """Rows of the first document of each text. An anti join would be moved down to the texts and shuffle them."""
        return rows.join(broadcast_if_small(copies), "doc_id", "left").where("copy is null").drop("copy")

    names = F.array_distinct(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["value"])))
    held = stored(once(found.where(F.size("spans") > 0).select("doc_id", F.explode(names).alias("entity"))), "entities")
    entities = stored(held.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= SUPPORT), "repeated-entities")
    held = stored(held.join(broadcast_if_small(entities), "entity", "left_semi"), "holding-entities")
    holding = found.where(F.size("spans") > 0)
    outside = F.regexp_replace(F.lower("text"), r"\[(?:email|ip|card|phone)\]", " ")
    terms = sanitised(holding).select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all(outside, F.lit(TERM), F.lit(0)))).alias("term"))
    both = stored(terms.join(broadcast_if_small(held), "doc_id").groupBy("entity", "term").agg(F.count("*").alias("n_both"))
                  .where(F.col("n_both") >= SUPPORT), "term-pairs")
    wanted = stored(both.select("term").distinct(), "terms")
    words = once(_words(docs).join(broadcast_if_small(wanted), "term")).groupBy("term").agg(F.count("*").alias("n_term"))
    total = F.lit(float(hashed.count() - copies.count()))
    disclosure = (F.log(total * F.col("n_both") / (F.col("n_term") * F.col("n_entity")))
                  / F.log(F.greatest(total / F.col("n_entity"), F.lit(1.0001))))
    return stored(both.join(words, "term").join(entities, "entity").groupBy("term").agg(F.max(disclosure).alias("disclosure"))
                  .where(F.col("disclosure") >= GENERALISE), "revealing")


def _words(docs: DataFrame) -> DataFrame:
    """``doc_id, term``: the different words of each text, lower-cased. Joins take these rows, not the texts."""
    return texts_of(docs).select("doc_id", F.explode(F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))).alias("term"))


def term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id, terms``: where revealing terms stand, in any document.

    The terms of each document are found first; then only the documents that hold
    some are searched for the places, each in its own row.
    """
    kind = F.when(F.col("disclosure") >= REMOVE, "removed").otherwise("generalised")
    wanted = stored(_words(docs).join(broadcast_if_small(terms), "term").groupBy("doc_id")
                    .agg(F.collect_list(F.struct("term", kind.alias("kind"))).alias("wanted")), "wanted-terms")

    def places(term: Column) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})"), term["term"], F.lit(r"(?!\p{L})"))
        return F.transform(_placed(pattern), lambda s: F.struct(
            s["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), term["kind"].alias("kind"),
            (s["start"] + F.length(s["value"])).alias("end"), s["value"].alias("value")))

    return texts_of(docs).join(broadcast_if_small(wanted), "doc_id").select("doc_id", F.flatten(F.transform("wanted", places)).alias("terms"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, text, base, spans``: identifiers alone, and together with the terms that disclose them.

    Positions count code points and ends are exclusive. A null text counts as
    empty and has no spans.
    """
    found = identifiers(docs)
    terms = revealing_terms(docs, found)
    if terms.isEmpty():
        return found.select("doc_id", "text", F.col("spans").alias("base"), "spans")
    extra = stored(term_spans(docs, terms), "term-spans")
    return (found.join(broadcast_if_small(extra), "doc_id", "left")
            .select("doc_id", "text", F.col("spans").alias("base"),
                    F.array_sort(F.concat("spans", F.coalesce("terms", F.array().cast(SPANS)))).alias("spans")))


def sanitised(found: DataFrame) -> DataFrame:
    """``doc_id, text`` with identifiers as ``[kind]``, generalised terms as ``[term]`` and removed ones left out."""
    mask = lambda s: F.when(s["kind"] == "removed", "").when(s["kind"] == "generalised", "[term]").otherwise(
        F.concat(F.lit("["), s["kind"], F.lit("]")))
    text = F.col("text")
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda state, s: F.when(s["start"] < state["at"], state).otherwise(F.struct(
        F.concat(state["done"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), mask(s)).alias("done"), s["end"].alias("at")))
    end = lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
    return found.select("doc_id", F.aggregate("spans", start, step, end).alias("text"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_terms``.

    Spans are written ``kind:start:end``, joined by commas.
    """
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind, *_ in KINDS]
    return personal_data(docs).select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                                      written(F.col("spans")).alias("spans"),
                                      (F.size("spans") - F.size("base")).cast("long").alias("n_terms"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return personal_data_report(read_table(spark, folder, "documents"))
