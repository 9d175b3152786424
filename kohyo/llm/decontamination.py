"""Find benchmark items that leaked into a corpus, with built-in Spark functions only.

Texts are looked at through windows as long as the benchmark items. Windows get
SimHash fingerprints of their words, and a multi-index over fingerprint blocks
finds every item within the Hamming radius. Candidates are then confirmed by the
exact weighted similarity of their word shingles.

Only windows that hold at least one item shingle are fingerprinted: a window
without any could not reach the similarity asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kohyo.llm.common import broadcast_if_small, read_table, stored, texts_of

WIDTH = 5         # words per shingle
SIMILARITY = 0.8
RADIUS = 19       # fingerprint bits that may differ; three deviations above what the similarity asked for gives
BLOCKS = 10       # so that some block differs in RADIUS // BLOCKS = 1 bit at most
BITS = 64


def words(text: str) -> Column:
    """Lower-cased words between ASCII white space."""
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda word: word != "")


def shingle_hashes(step: int = 1) -> Column:
    """Hashes of the WIDTH-word shingles of column ``words`` at every ``step``-th position."""
    return F.expr(f"transform(if(size(words) < {WIDTH}, array(), sequence(1, size(words) - {WIDTH - 1}, {step})), "
                  f"at -> xxhash64(slice(words, at, {WIDTH})))")


def sampling_step(shortest: int) -> int:
    """How many positions may be skipped while every similar window still shows a common shingle.

    At most a fourth of a similar window's shingles are not shared, so one of
    the sampled positions is, if a window holds more samples than that.
    """
    return 3 if shortest >= 9 else 2 if shortest >= 2 else 1


def fingerprints(passages: DataFrame) -> DataFrame:
    """``passages(key, words)`` with a 64-bit SimHash: each bit is the majority over the words' hashes."""
    ones = [F.sum(F.shiftrightunsigned("h", bit).bitwiseAND(1)).alias(f"b{bit}") for bit in range(BITS)]
    bits = [F.when(F.col(f"b{bit}") * 2 > F.col("n"), F.lit(1 << bit if bit < 63 else -(1 << 63))).otherwise(0)
            for bit in range(BITS)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    coded = (passages.select("key", F.explode("words").alias("word")).select("key", F.xxhash64("word").alias("h"))
             .groupBy("key").agg(F.count("*").alias("n"), *ones).select("key", total.alias("fingerprint")))
    return stored(coded, "fingerprints")


def blocks(flips: bool) -> Column:
    """``(block, value)`` of each fingerprint block, and with ``flips`` also of every value one bit away."""
    cuts = [BITS * k // BLOCKS for k in range(BLOCKS + 1)]
    keys = []
    for k, (low, high) in enumerate(zip(cuts, cuts[1:])):
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1)
        changes = [0] + [1 << bit for bit in range(high - low)] * flips
        keys += [F.struct(F.lit(k).alias("block"), value.bitwiseXOR(F.lit(change)).alias("value")) for change in changes]
    return F.explode(F.array(*keys)).alias("at")


def _weights(passages: DataFrame, name: str) -> DataFrame:
    """How often each shingle occurs in each passage."""
    return (passages.select(F.col("key").alias(name), F.explode(shingle_hashes()).alias("shingle"))
            .groupBy(name, "shingle").agg(F.count("*").alias(f"{name}_weight")))


def similar_items(passages: DataFrame, items: DataFrame) -> DataFrame:
    """``passage, item, similarity`` of the pairs of equal nominal size that reach SIMILARITY.

    Both tables have ``key, words, size``. The similarity is the shared weight
    of their shingles over the joint weight; a shingle weighs as often as it occurs.
    """
    coded = passages.join(fingerprints(passages), "key").select(F.col("key").alias("passage"), "size", "fingerprint", blocks(False))
    index = items.join(fingerprints(items), "key").select(F.col("key").alias("item"), "size", F.col("fingerprint").alias("other"),
                                                          "fingerprint", blocks(True)).drop("fingerprint")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= RADIUS
    pairs = stored(coded.join(index, ["size", "at"]).where(near).select("passage", "item").distinct(), "fingerprint-pairs")
    a, b = _weights(passages, "passage"), _weights(items, "item")
    shared = (pairs.join(a, "passage").join(b, ["item", "shingle"])
              .groupBy("passage", "item").agg(F.sum(F.least("passage_weight", "item_weight")).alias("shared")))
    size_a, size_b = (w.groupBy(n).agg(F.sum(f"{n}_weight").alias(f"{n}_size")) for w, n in ((a, "passage"), (b, "item")))
    similarity = F.col("shared") / (F.col("passage_size") + F.col("item_size") - F.col("shared"))
    return (shared.join(size_a, "passage").join(size_b, "item").select("passage", "item", similarity.alias("similarity"))
            .where(F.col("similarity") >= SIMILARITY))


def exact_places(split: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, start_word, item_words``: where the words of ``items(key, words, size)`` first stand in a row."""
    sizes = [row.size for row in items.select("size").distinct().collect()]  # at most WIDTH - 1 of them
    runs = [F.expr(f"transform(if(size(words) < {n}, array(), sequence(1, size(words) - {n - 1})), "
                   f"at -> struct(at - 1 as start_word, array_join(slice(words, at, {n}), ' ') as phrase))") for n in sizes]
    phrases = items.select(F.col("key").alias("item_id"), F.col("size").alias("item_words"), F.array_join("words", " ").alias("phrase"))
    return (split.select("doc_id", F.explode(F.concat(*runs)).alias("run")).select("doc_id", "run.*")
            .join(broadcast_if_small(phrases), "phrase").groupBy("doc_id", "item_id").agg(F.min(F.struct("start_word", "item_words")).alias("first"))
            .select("doc_id", "item_id", F.lit(1.0).alias("similarity"), "first.*"))


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, start_word, item_words`` of every benchmark item found in a document.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``. Words are
    counted from 0; of several similar windows the closest counts, then the
    first. Items of fewer than five words have no shingle: they are found where
    exactly their words stand in a row. ``item_words`` tells them apart, since a
    mention of a word or two need not be a leak. Null texts and items without words
    are in no pair; an empty table on either side gives an empty result. Repeated
    items are each reported.
    """
    worded = stored(benchmark.select(F.col("item_id").alias("key"), words("text").alias("words"))
                    .withColumn("size", F.size("words")).where(F.col("size") > 0).distinct(), "items")
    items, short = worded.where(F.col("size") >= WIDTH), worded.where(F.col("size") < WIDTH)
    shortest = items.agg(F.min("size")).first()[0] or WIDTH
    step = sampling_step(shortest - WIDTH + 1)
    known = stored(items.select("size", F.posexplode(shingle_hashes()).alias("offset", "shingle")).distinct(), "item-shingles")

    split = texts_of(docs).select("doc_id", words("text").alias("words"))
    found = (split.select("doc_id", F.posexplode(shingle_hashes(step)).alias("nth", "shingle"))
             .join(broadcast_if_small(known), "shingle")
             .select("doc_id", "size", F.greatest(F.col("nth") * step - F.col("offset"), F.lit(0)).alias("start"))
             .groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("windows")))
    found = stored(found, "windows")
    windows = stored(split.join(broadcast_if_small(found), "doc_id")
                     .select("doc_id", "words", F.explode("windows").alias("w"))
                     .select("doc_id", "w.start", "w.size", F.expr("slice(words, w.start + 1, w.size)").alias("words"))
                     .withColumn("key", F.xxhash64("size", "words")), "window-words")
    passages = stored(windows.select("key", "words", "size").dropDuplicates(["key"]), "passages")
    matches = stored(similar_items(passages, items), "leaks")
    best = F.min(F.struct((-F.col("similarity")).alias("rank"), F.col("start"), F.col("size"))).alias("best")
    leaks = (windows.select("doc_id", "start", "size", F.col("key").alias("passage"))
             .join(broadcast_if_small(matches), "passage").groupBy("doc_id", F.col("item").alias("item_id")).agg(best)
             .select("doc_id", "item_id", (-F.col("best.rank")).alias("similarity"), F.col("best.start").alias("start_word"), F.col("best.size").alias("item_words")))
    return leaks if short.isEmpty() else leaks.unionByName(exact_places(split, short))


def leaked_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` in the whole ``documents`` table."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
