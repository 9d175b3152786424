"""Projects of different ministries that state the same purpose.

Purposes are compared by their runs of three characters. Only distinct texts are
compared; copies are counted, never paired. Official prose has so many runs in
common that most texts share even rare ones, so candidates are not joined: the
texts are dealt into blocks, one task compares two blocks, and only pairs that
are alike leave it.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kohyo.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEXT = ["review_year", "text"]
BLOCK = 20_000  # distinct texts of one review; a task holds two blocks
TILE = 2_048  # texts multiplied at once
OWN, SHARED = 896, 128  # columns for one frequent piece each, and columns that the other pieces share


def _pieces(bare: str) -> np.ndarray:
    """The distinct runs of three consecutive characters, each as one number."""
    c = np.frombuffer(bare.encode("utf-32-le"), np.uint32).astype(np.int64)
    return np.unique(c[:-2] << 42 | c[1:-1] << 21 | c[2:])


def _alike(group: pd.DataFrame) -> pd.DataFrame:
    """The pairs of texts of two blocks (or of one) that share half of their joint pieces.

    A matrix product bounds what two texts share from above, because pieces in a
    shared column count as equal; pairs within the bound are then compared exactly.
    """
    pieces = [_pieces(bare) for bare in group["bare"]]
    size = np.array([len(p) for p in pieces])
    _, place, often = np.unique(np.concatenate(pieces), return_inverse=True, return_counts=True)
    rank = np.empty(len(often), np.int64)
    rank[np.argsort(-often, kind="stable")] = np.arange(len(often))
    column = np.split(np.where(rank < OWN, rank, OWN + rank % SHARED)[place], np.cumsum(size)[:-1])
    texts, sole, block = (group[c].to_numpy() for c in ("text", "sole", "block"))

    def matrix(rows: np.ndarray) -> np.ndarray:
        cells = np.repeat(np.arange(len(rows)) * (OWN + SHARED), size[rows]) + np.concatenate([column[r] for r in rows])
        return np.bincount(cells, minlength=len(rows) * (OWN + SHARED)).astype(np.float32).reshape(len(rows), -1)

    def tiles(b: int) -> list[np.ndarray]:
        rows = np.flatnonzero(block == b)
        rows = rows[np.argsort(size[rows], kind="stable")]
        return [rows[k:k + TILE] for k in range(0, len(rows), TILE)]

    found = []
    i, j = group["i"].iloc[0], group["j"].iloc[0]
    ours = tiles(i)
    theirs = ours if i == j else tiles(j)
    for n, a in enumerate(ours):
        left = matrix(a)
        for b in theirs[n:] if i == j else theirs:
            if 2 * size[a[-1]] < size[b[0]] or 2 * size[b[-1]] < size[a[0]]:
                continue
            # Half of the joint pieces are shared when three times the shared ones reach both sizes together.
            near = np.nonzero(3 * (left @ matrix(b).T) >= (size[a][:, None] + size[b][None, :]).astype(np.float32))
            for x, y in zip(a[near[0]], b[near[1]]):
                if (a is b and x >= y) or (sole[x] is not None and sole[x] == sole[y]):
                    continue
                shared = len(np.intersect1d(pieces[x], pieces[y], assume_unique=True))
                if 3 * shared >= size[x] + size[y]:
                    found.append((group["review_year"].iloc[0], texts[x], texts[y], shared / (size[x] + size[y] - shared)))
    return pd.DataFrame(found, columns=[*TEXT, "other", "similarity"])


def similar_texts(texts: DataFrame, block: int = BLOCK) -> DataFrame:
    """``review_year, text, other, similarity`` of the texts that share half of their joint pieces, in both directions.

    ``texts`` has ``review_year, text, sole, bare``; two texts that only the same
    ``sole`` ministry uses are not compared. Each text goes to as many tasks as its
    review has blocks of about ``block`` texts.
    """
    blocks = texts.groupBy("review_year").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = (texts.join(F.broadcast(blocks), "review_year").withColumn("block", F.pmod(F.xxhash64("text"), "blocks").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(*TEXT, "sole", "bare", "block", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j")))
    found = stored(dealt.groupBy("review_year", "i", "j").applyInPandas(
        _alike, "review_year int, text string, other string, similarity double"), "similar-texts")
    return found.unionByName(found.select("review_year", F.col("other").alias("text"), F.col("text").alias("other"), "similarity"))


def overlapping_projects(projects: DataFrame) -> DataFrame:
    """Per project, how many projects of other ministries have a purpose at least half alike in the same review, and the closest.

    White space does not count; purposes below three characters are left out.
    """
    bare = F.regexp_replace("purpose", r"(?U)\s+", "")
    stated = stored(projects.where("ministry is not null").select("review_year", "project_id", "ministry", bare.alias("bare"))
                    .where(F.length("bare") >= 3).withColumn("text", F.sha2("bare", 256)), "purposes")
    users = stored(stated.groupBy(*TEXT, "ministry").agg(F.count("*").alias("projects"), F.min("project_id").alias("first_id")), "purpose-users")
    sole = F.when(F.min("ministry") == F.max("ministry"), F.min("ministry")).alias("sole")
    texts = stored(stated.groupBy(*TEXT).agg(sole, F.min("bare").alias("bare")), "purpose-texts")
    links = similar_texts(texts).unionByName(texts.select(*TEXT, F.col("text").alias("other"), F.lit(1.0).alias("similarity")))
    others = users.select("review_year", F.col("text").alias("other"), F.col("ministry").alias("other_ministry"), "projects", "first_id")
    closest = F.min(F.struct((-F.col("similarity")).alias("rank"), "first_id", "other_ministry")).alias("closest")
    found = (users.select(*TEXT, "ministry").join(links, TEXT).join(others, ["review_year", "other"]).where("ministry <> other_ministry")
             .groupBy(*TEXT, "ministry").agg(F.sum("projects").alias("overlaps"), F.count_distinct("other_ministry").alias("ministries"), closest))
    return stated.drop("bare").join(found, [*TEXT, "ministry"]).select(
        "review_year", "project_id", "ministry", "overlaps", "ministries", F.col("closest.first_id").alias("closest_id"),
        F.col("closest.other_ministry").alias("closest_ministry"), (-F.col("closest.rank")).alias("similarity"))
