"""Byte-level BPE encoding and decoding from a rank file.

Each piece of text starts as single bytes. A segment tree over the byte
positions holds at its root the smallest rank of any neighbouring pair; walking
down to the leftmost such leaf finds the next merge, and a merge updates only
the leaves of the live neighbours and their ancestors. Pieces of similar length
are merged side by side, one tree per column of the arrays.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from kohyo.llm.common import read_table, release_memory, text_slices, texts_of
from kohyo.llm.text_units import UnitEncoder

# The split pattern of the public 50k byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)  # the rank of a pair that no token joins
SIDE_BY_SIDE = 256          # bytes; longer pieces are merged one at a time
CELLS = 1 << 20             # bytes of the pieces merged together, padding included
DECODED = 1 << 16           # IDs decoded in one go


class PairRanks:
    """Hash table from a pair of neighbouring token IDs to the ID of the token that joins them."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[token[:i]] << 32) | ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.shift = np.uint64(64 - max(4, (4 * len(pairs)).bit_length()))
        self.keys = np.full(1 << (64 - int(self.shift)), -1, np.int64)
        self.values = np.full(len(self.keys), NONE, np.int32)
        self.probes, left = 0, np.arange(len(keys))
        while len(left):
            slot = self._slots(keys[left], self.probes)
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[left[free]]  # of several keys for one slot, one wins
            won = self.keys[slot] == keys[left]
            self.values[slot[won]] = values[left[won]]
            left, self.probes = left[~won], self.probes + 1

    @cached_property
    def by_pair(self) -> dict[int, int]:
        """The same table as a dictionary, for looking up one pair at a time."""
        used = self.keys >= 0
        return dict(zip(self.keys[used].tolist(), self.values[used].tolist()))

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        first = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift
        return (first.astype(np.int64) + probe) & (len(self.keys) - 1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of many pairs; a negative ID means that there is no neighbour."""
        keys = (left.astype(np.int64) << 32) | right
        found = np.full(len(keys), NONE, np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        for probe in range(self.probes):
            slot = self._slots(keys[open_], probe)
            hit = self.keys[slot] == keys[open_]
            found[open_[hit]] = self.values[slot[hit]]
            open_ = open_[~hit & (self.keys[slot] != -1)]
            if not len(open_):
                break
        return found


def merge_side_by_side(pieces: list[bytes], first_ids: np.ndarray, ranks: PairRanks) -> list[bytes]:
    """Packed token IDs of many pieces, each merged in its own column of shared arrays."""
    n = len(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64, n)
    width = 1 << max(1, int(lengths.max() - 1).bit_length())
    column = np.arange(n)
    tokens = np.full((width + 2, n), -1, np.int32)  # a free row on either side stands for "no neighbour"
    inside = np.arange(width)[:, None] < lengths
    data = np.frombuffer(b"".join(pieces), np.uint8)
    tokens[1:-1].T[inside.T] = first_ids[data]
    rows = np.arange(width + 2)[:, None]
    following = np.where(rows >= lengths, width + 1, rows + 1).astype(np.int32)
    previous = np.repeat(np.maximum(rows - 1, 0), n, axis=1).astype(np.int32)
    tree = np.full((2 * width, n), NONE, np.int32)
    tree[width:] = ranks(tokens[1:-1].ravel(), tokens[2:].ravel()).reshape(width, n)
    level = width
    while level > 1:
        tree[level // 2:level] = np.minimum(tree[level:2 * level:2], tree[level + 1:2 * level:2])
        level //= 2
    live = column[tree[1] < NONE]
    while len(live):
        node = np.ones(len(live), np.int64)
        while node[0] < width:
            node *= 2
            node += tree[node, live] > tree[node + 1, live]
        at = node - width + 1
        gone = following[at, live]
        after, before = following[gone, live], previous[at, live]
        tokens[at, live] = tree[node, live]
        tokens[gone, live] = -1
        following[at, live] = after
        previous[after, live] = at
        here = tokens[at, live]
        tree[node, live] = ranks(here, tokens[after, live])
        tree[gone + width - 1, live] = NONE
        joined = before > 0
        tree[before[joined] + width - 1, live[joined]] = ranks(tokens[before, live], here)[joined]
        path = np.concatenate([node, gone + width - 1, before[joined] + width - 1])
        owner = np.concatenate([live, live, live[joined]])
        while path[0] > 1:
            path = path >> 1
            tree[path, owner] = np.minimum(tree[2 * path, owner], tree[2 * path + 1, owner])
        live = live[tree[1, live] < NONE]
    flat = tokens.T
    kept = flat >= 0
    packed = flat[kept].astype("<u4").tobytes()
    ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
    return [packed[start:end] for start, end in zip([0, *ends], ends)]


def merge_long(piece: bytes, first_ids: np.ndarray, pairs: dict[int, int]) -> bytes:
    """Packed token IDs of one long piece, by the same tree held in plain lists."""
    none, n = int(NONE), len(piece)
    width = 1 << (n - 1).bit_length()
    tokens = first_ids[np.frombuffer(piece, np.uint8)].tolist()
    following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
    tree = [none] * (2 * width)
    tree[width:width + n - 1] = [pairs.get((a << 32) | b, none) for a, b in zip(tokens, tokens[1:])]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(position: int, rank: int) -> None:
        node = position + width
        tree[node] = rank
        while node > 1:
            node >>= 1
            best = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == best:
                break
            tree[node] = best

    while (rank := tree[1]) != none:
        node = 1
        while node < width:
            node = 2 * node + (tree[2 * node] > rank)
        at = node - width
        gone = following[at]
        after, before = following[gone], previous[at]
        tokens[at], tokens[gone], following[at] = rank, -1, after
        put(gone, none)
        if after < n:
            previous[after] = at
        put(at, pairs.get((rank << 32) | tokens[after], none) if after < n else none)
        if before >= 0:
            put(before, pairs.get((tokens[before] << 32) | rank, none))
    return np.array([t for t in tokens if t >= 0], "<u4").tobytes()


class ByteBpe:
    """Encoder and decoder for one rank file (``base64(token) rank`` per line)."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.first_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self.pattern = regex.compile(SPLIT)
        self.units = UnitEncoder(self._encode_units)

    @cached_property
    def pairs(self) -> PairRanks:
        return PairRanks(self.ranks)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Packed IDs (little-endian, 32 bits) of pieces that the pattern has split."""
        packed = [self.ranks[p].to_bytes(4, "little") if p in self.ranks else b"" for p in pieces]
        todo = sorted((i for i, ids in enumerate(packed) if not ids), key=lambda i: len(pieces[i]))
        while todo:
            longest = max(8, 1 << (len(pieces[todo[0]]) - 1).bit_length())
            end = next((k for k, i in enumerate(todo) if len(pieces[i]) > longest), len(todo))
            end = min(end, max(1, CELLS // longest))
            group, todo = todo[:end], todo[end:]
            if longest > SIDE_BY_SIDE:
                merged = [merge_long(pieces[i], self.first_ids, self.pairs.by_pair) for i in group]
            else:
                merged = merge_side_by_side([pieces[i] for i in group], self.first_ids, self.pairs)
            for i, ids in zip(group, merged):
                packed[i] = ids
        return packed

    def _encode_units(self, units: list[str]) -> Iterator[tuple[str, bytes]]:
        split = [[p.encode() for p in self.pattern.findall(unit)] for unit in units]
        pieces = list(set().union(*split))
        ids = dict(zip(pieces, self.encode_pieces(pieces)))
        return zip(units, [b"".join(map(ids.__getitem__, found)) for found in split])

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.units.encode(texts)

    def decode(self, packed: bytes) -> bytes:
        ids = np.frombuffer(packed, "<u4")
        return b"".join(b"".join(map(self.token_bytes.__getitem__, ids[first:first + DECODED].tolist()))
                        for first in range(0, len(ids), DECODED))


_loaded: dict[str, ByteBpe] = {}


def _bpe(shared) -> ByteBpe:
    """The worker's encoder for a broadcast rank file, built once."""
    if shared.id not in _loaded:
        _loaded.clear()
        _loaded[shared.id] = ByteBpe(shared.value)
    return _loaded[shared.id]


class _Shared:
    """A broadcast value with an ID that survives pickling."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            self.content = spark.sparkContext.broadcast(file.read())
        self.id = os.path.abspath(path)

    @property
    def value(self) -> bytes:
        return self.content.value


def encode_texts(docs: DataFrame, rank_file: str, decoded: bool = False) -> DataFrame:
    """``doc_id, ids``: each whole text's token IDs, packed as little-endian unsigned 32-bit integers.

    No special tokens are added or recognised. A null or empty text has no
    tokens. The rank file is read by the driver and is of fixed size. With
    ``decoded`` the IDs are also decoded again in the same pass, into a binary
    column of that name.
    """
    shared = _Shared(docs.sparkSession, rank_file)
    names = ["doc_id", "ids", "decoded"][:2 + decoded]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(shared)
        for batch in text_slices(batches):
            ids = bpe.encode(batch.column("text").to_pylist())
            columns = [ids, map(bpe.decode, ids)][:1 + decoded]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.binary()) for c in columns)], names)
        bpe.units.known.clear()
        release_memory()

    return texts_of(docs).mapInArrow(encode, "doc_id long, ids binary" + ", decoded binary" * decoded)


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids, decoded``: the bytes that packed token IDs stand for."""
    shared = _Shared(encoded.sparkSession, rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(shared)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                texts = [bpe.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])
        release_memory()

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


def bpe_round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every text encoded and decoded again."""
    return encode_texts(docs, rank_file, decoded=True).select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def bpe_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of the whole ``documents`` table with the vocabulary in TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe_round_trip(read_table(spark, folder, "documents"), ranks)
