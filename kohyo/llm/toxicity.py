"""Toxicity scores from a small convolutional text classifier trained in numpy.

A word's vector is the sum of two hashed embeddings, of the whole word and of
its beginning, so that inflected forms share what was learned. Filters over one,
two and three neighbouring words are max-pooled over the whole text and feed a
logistic output. Thresholds are calibrated per language, which is told from the
text's own function words, on all labelled texts that the classifier was not
fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kohyo.llm.common import SpanHasher, lower_ascii, read_table, stored, text_slices, texts_of, utf8_bytes, word_spans
from kohyo.llm.license_scan import SEPARATOR

SAMPLE_PER_LABEL = 3000   # labelled documents of each class that the classifier is fitted on, at most
SAMPLE_CHARS = 30_000_000 # characters that the whole texts of one class have together, at most
LONGEST = 1_000_000       # characters; longer texts only count for the thresholds
BINS = 1000               # steps of the probability in which thresholds are chosen
THRESHOLD = 0.3           # a score from here on means toxic, whatever the language
BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 17, 8, 6, (1, 2, 3)
BEGINNING = 4             # bytes
PADS = max(WIDTHS) - 1

# Frequent function words by language; a text counts for the language with most hits, else for "other".
FUNCTION_WORDS = {
    "en": "the and of to in is that it was for with",
    "de": "der die und das nicht mit den ist von zu",
    "fr": "le les des et est une du que dans pour",
    "es": "el los las que por con una del se y",
}


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two embedding rows per word, with padding after each text, and where each text begins."""
    data = lower_ascii(data)
    words = word_spans(data, offsets, SEPARATOR)
    hasher = SpanHasher(data)
    whole = hasher(words.starts, words.ends)
    begins = hasher(words.starts, np.minimum(words.ends, words.starts + BEGINNING)) ^ np.uint64(0x5BD1E995)
    rows = np.arange(len(offsets))
    bounds = words.bounds + PADS * rows
    features = np.zeros((bounds[-1], 2), np.int32)
    at = np.arange(len(whole)) + PADS * words.rows()
    features[at, 0] = 1 + whole % np.uint64(BUCKETS - 1)
    features[at, 1] = 1 + begins % np.uint64(BUCKETS - 1)
    return features, bounds


def _languages() -> np.ndarray:
    """For each embedding row, one more than the index of the language whose function word it is, or 0."""
    votes = np.zeros(BUCKETS, np.int8)
    for k, words in enumerate(FUNCTION_WORDS.values()):
        data = np.frombuffer(words.encode(), np.uint8)
        votes[word_features(data, np.array([0, len(data)]))[0][:-PADS, 0]] = k + 1
    return votes


@dataclass
class ToxicityModel:
    embedding: np.ndarray            # BUCKETS x SIZE; row 0 is padding
    filters: dict[int, np.ndarray]   # width -> (width * SIZE) x FILTERS
    output: np.ndarray
    bias: float

    def pooled(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest answer of every filter in every text, and the vectors it was computed from."""
        vectors = self.embedding[features[:, 0]] + self.embedding[features[:, 1]]
        answers = []
        for width, weights in self.filters.items():
            total = vectors @ weights[:SIZE]
            for k in range(1, width):
                total[:-k] += vectors[k:] @ weights[k * SIZE:(k + 1) * SIZE]
            answers.append(total)
        return np.concatenate(answers, axis=1), vectors

    def raw(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        answers, _ = self.pooled(features, bounds)
        strongest = np.maximum(np.maximum.reduceat(answers, bounds[:-1], axis=0), 0)
        return 1 / (1 + np.exp(-np.clip(strongest @ self.output + self.bias, -30, 30)))


_votes: list[np.ndarray] = []


def text_language(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Index into FUNCTION_WORDS per text; one past the last where no function word occurs."""
    if not _votes:
        _votes.append(_languages())
    voted = _votes[0][features[:, 0]]
    hits = np.stack([np.add.reduceat(voted == k + 1, bounds[:-1], dtype=np.int64) for k in range(len(FUNCTION_WORDS))])
    return np.where(hits.max(axis=0) > 0, hits.argmax(axis=0), len(FUNCTION_WORDS))


def fit_toxicity(texts: list[str], toxic: np.ndarray, epochs: int = 12, seed: int = 5) -> ToxicityModel:
    """Train on labelled texts.

    The first embedding dimension starts from each word's log-odds between the
    classes, the rest at random. Only the words that won the max-pooling receive
    gradients, so a step touches few embedding rows.
    """
    slices = text_slices([pa.record_batch({"text": pa.array(texts, pa.string())})])  # hashing takes many times a text's size
    parts = [word_features(*utf8_bytes(part.column("text"))) for part in slices]
    features = np.concatenate([words for words, _ in parts])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(starts) for _, starts in parts]))])
    rng = np.random.default_rng(seed)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    counts = np.full((2, BUCKETS), 0.5)
    for column in (0, 1):
        pairs = np.unique(owner * BUCKETS + features[:, column])
        np.add.at(counts, (toxic[pairs // BUCKETS].astype(int), pairs % BUCKETS), 1)
    share = [max(1, (toxic == k).sum()) for k in (0, 1)]
    embedding = rng.normal(0, 0.01, (BUCKETS, SIZE)).astype(np.float32)
    embedding[:, 0] = 0.3 * (np.log(counts[1] / share[1]) - np.log(counts[0] / share[0]))
    embedding[0] = 0
    filters = {w: rng.normal(0, 0.1, (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
    for weights in filters.values():
        weights[::SIZE, :FILTERS // 2] += 0.7
    model = ToxicityModel(embedding, filters, np.full(FILTERS * len(WIDTHS), 0.2, np.float32), -2.0)
    squares = {"embedding": np.full(embedding.shape, 1e-3, np.float32), "output": np.full(model.output.shape, 1e-3)}
    squares |= {w: np.full(f.shape, 1e-3, np.float32) for w, f in filters.items()}
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 128)):
            part = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in batch])
            starts = np.concatenate([[0], np.cumsum(bounds[batch + 1] - bounds[batch])])
            _step(model, squares, features[part], starts, toxic[batch])
    return model


def _step(model: ToxicityModel, squares: dict, features: np.ndarray, starts: np.ndarray, toxic: np.ndarray) -> None:
    answers, vectors = model.pooled(features, starts)
    winners = np.stack([answers[a:b].argmax(axis=0) + a for a, b in zip(starts, starts[1:])])
    columns = np.arange(answers.shape[1])
    strongest = np.maximum(answers[winners, columns], 0)
    error = 1 / (1 + np.exp(-np.clip(strongest @ model.output + model.bias, -30, 30))) - toxic
    back = error[:, None] * model.output * (strongest > 0) / len(toxic)

    def move(weights: np.ndarray, gradient: np.ndarray, past: np.ndarray, rate: float = 0.05) -> None:
        past += gradient ** 2
        weights -= rate * gradient / np.sqrt(past)

    gradient = np.zeros((len(features), SIZE), np.float32)
    for k, (width, weights) in enumerate(model.filters.items()):
        own = slice(k * FILTERS, (k + 1) * FILTERS)
        change = np.zeros_like(weights)
        for step in range(width):
            at = np.minimum(winners[:, own] + step, len(features) - 1)
            rows = slice(step * SIZE, (step + 1) * SIZE)
            change[rows] = np.einsum("nf,nfd->df", back[:, own], vectors[at])
            np.add.at(gradient, at, back[:, own][:, :, None] * weights[rows].T[None])
        move(weights, change, squares[width])
    touched = np.flatnonzero(np.abs(gradient).sum(axis=1))
    rows, place = np.unique(features[touched].ravel(), return_inverse=True)
    change = np.zeros((len(rows), SIZE), np.float32)
    np.add.at(change, place, np.repeat(gradient[touched], 2, axis=0))
    change[rows == 0] = 0
    past = squares["embedding"][rows] + change ** 2
    squares["embedding"][rows] = past
    model.embedding[rows] -= 0.05 * change / np.sqrt(past)
    move(model.output, (error[:, None] * strongest).mean(axis=0), squares["output"])
    model.bias -= 0.2 * float(error.mean())


def best_thresholds(counts: np.ndarray, fitted: np.ndarray) -> np.ndarray:
    """Per language the probability that splits its texts with the best F1; all languages' texts where it has few toxic ones.

    ``counts`` has the texts by language, class and bin. ``fitted`` has, by class,
    how many more the classifier was fitted on: the others stand for them, so that
    classes keep the proportion they have among all labelled texts.
    """
    weights = 1 + fitted / np.maximum(counts.sum(axis=(0, 2)), 1)
    thresholds = np.full(len(counts), 0.5)
    for k, own in enumerate(counts):
        own = (own if own[1].sum() >= 10 else counts.sum(axis=0)) * weights[:, None]
        if own[1].any():
            clean, toxic = own[:, ::-1].cumsum(axis=1)[:, ::-1]  # at or above each limit
            f1 = 2 * toxic / np.maximum(clean + toxic + toxic[0], 1e-9)
            thresholds[k] = np.clip(np.median(np.flatnonzero(f1 >= f1.max() - 1e-12)) / BINS, 0.02, 0.98)
    return thresholds


def raw_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, raw, language`` of every whole text, from the text alone; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            features, bounds = word_features(*utf8_bytes(batch.column("text")))
            raw = shared.value.raw(features, bounds).astype(np.float64)
            language = text_language(features, bounds).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(raw), pa.array(language)], ["doc_id", "raw", "language"])

    return texts_of(docs).mapInArrow(score, "doc_id long, raw double, language int")


def toxicity_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, toxic, text``: the whole texts to fit on, drawn by a hash of ``doc_id``.

    Of each class these are at most SAMPLE_PER_LABEL texts with SAMPLE_CHARS
    characters together. A fourth of the labelled documents is never drawn, so
    that some are left for the thresholds.
    """
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = stored(labels.where(F.pmod(F.xxhash64("doc_id", F.lit("thresholds")), F.lit(4)) > 0)
                   .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= SAMPLE_PER_LABEL), "toxicity-drawn")
    together = F.sum(F.length("text")).over(Window.partitionBy("toxic").orderBy("nth"))
    return (texts_of(docs).join(F.broadcast(drawn), "doc_id").where(F.length("text") <= LONGEST)
            .withColumn("chars", together).where(F.col("chars") <= SAMPLE_CHARS).select("doc_id", "toxic", "text"))


def calibrated(scores: DataFrame, labels: DataFrame, sample: DataFrame, fitted: np.ndarray) -> DataFrame:
    """``doc_id, score``: each language's own threshold is mapped to THRESHOLD."""
    counts = np.zeros((len(FUNCTION_WORDS) + 1, 2, BINS))
    step = F.least(F.floor(F.col("raw") * BINS), F.lit(BINS - 1)).alias("step")
    for row in (scores.join(labels, "doc_id").join(F.broadcast(sample), "doc_id", "left_anti")
                .groupBy("language", "toxic", step).count().collect()):
        counts[row.language, row.toxic, row.step] = row["count"]
    powers = F.array(*[F.lit(float(np.log(THRESHOLD) / np.log(limit))) for limit in best_thresholds(counts, fitted)])
    return scores.select("doc_id", F.pow("raw", F.get(powers, F.col("language"))).alias("score"))


def held_out_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` with every fourth document (by CRC-32 of its ID) kept from learning.

    Without labelled rows every score is 0.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = labels.where(~held_out & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = stored(toxicity_sample(docs, known), "toxicity-sample")
    rows = sorted(sample.collect())
    if rows:
        toxic = np.array([row.toxic for row in rows], np.float32)
        model = fit_toxicity([row.text for row in rows], toxic)
        scored = calibrated(stored(raw_scores(docs, model), "toxicity"), known, sample.select("doc_id"), np.bincount(toxic.astype(int), minlength=2))
    else:
        scored = docs.select("doc_id", F.lit(0.0).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``."""
    return held_out_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
