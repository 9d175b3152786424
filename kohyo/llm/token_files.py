"""Token IDs in length-delimited binary record files, with an offset index per file.

File layout (all numbers little-endian)::

    header   magic "TOKR", unsigned 32-bit bytes per token ID (2 or 4)
    record   unsigned 64-bit payload length, masked checksum of that length,
             payload (signed 64-bit doc_id, then the token IDs),
             masked checksum of the payload

The index beside each file holds ``doc_id, offset, payload length`` per record,
so that a reader can fetch records in any order. A checksum is the CRC-32 turned
right by 15 bits plus a constant, so that data which itself holds checksums
still gets a useful one.
"""

from __future__ import annotations

import codecs
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kohyo.llm.byte_bpe import SPLIT
from kohyo.llm.common import read_table, stored, text_slices, texts_of
from kohyo.llm.text_units import REMEMBERED, UnitEncoder
from kohyo.session import fresh_output_dir

MAGIC = b"TOKR"
INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("length", "<u8")])
COMMON = re.compile("[\0-\u0557]*")  # Latin, Greek, Cyrillic: no version of Unicode sorts these characters differently
PARTS = regex.compile(SPLIT)
# Byte-level vocabularies write a byte as the character of the same number if that is visible, and the others
# as characters from 256 on, in order. Byte 255 separates parts here.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [byte for byte in range(256) if byte not in _VISIBLE]
BYTE_CHARACTERS = "".join(chr(b) if b in _VISIBLE else chr(256 + _HIDDEN.index(b)) for b in range(255)) + " "
MANIFEST = "file string, first_doc long, records long, tokens long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record: length, its checksum, payload, its checksum."""
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))])


def read_frames(stream) -> Iterator[bytes]:
    """Payloads of a stream of records; a damaged or cut-off record raises ``ValueError``."""
    while head := stream.read(12):
        if len(head) < 12 or masked_crc(head[:8]) != struct.unpack("<I", head[8:])[0]:
            raise ValueError("damaged record length")
        size, = struct.unpack("<Q", head[:8])
        body = stream.read(size + 4)
        if len(body) < size + 4 or masked_crc(body[:size]) != struct.unpack("<I", body[size:])[0]:
            raise ValueError("damaged record")
        yield body[:size]


class _Tokenizer:
    """A tokenizers-library encoder that turns each distinct unit of text into packed IDs once."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = Tokenizer(self.tokenizer.model)  # takes parts that are split and written in byte characters already
        self.model.pre_tokenizer = CharDelimiterSplit(" ")
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        # A token of a byte-level vocabulary is written with one character per byte.
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self.tokenizer.get_vocab().items():
            self.sizes[token_id] = len(token)
        self.units = UnitEncoder(self._encode_units, remembered=4 * REMEMBERED)  # the library is slow on new units

    def _encode_units(self, units: list[str]) -> Iterator[tuple[str, bytes]]:
        """Split common units here, which costs far less than the library's own splitter, and have its model encode the parts."""
        common, other = [], []
        for unit in units:
            (common if COMMON.fullmatch(unit) else other).append(unit)
        for unit, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            yield unit, np.array(found.ids, f"<u{self.width}").tobytes()
        if common:
            parts = chain.from_iterable(map(PARTS.findall, common))
            data = "\udcff".join(parts).encode("utf-8", "surrogateescape")  # byte 255, which no text holds, between parts
            text = codecs.charmap_decode(data, "strict", BYTE_CHARACTERS)[0]
            found, = self.model.encode_batch_fast([text], add_special_tokens=False)
            ids = np.array(found.ids, f"<u{self.width}")
            ends = np.cumsum([len(unit.encode()) for unit in common])
            cuts = (np.searchsorted(np.cumsum(self.sizes[ids]), ends, side="right") * self.width).tolist()
            packed = ids.tobytes()
            yield from zip(common, (packed[start:end] for start, end in zip([0, *cuts], cuts)))


_loaded: dict[str, _Tokenizer] = {}


def write_token_files(docs: DataFrame, definition_file: str, end_id: int = 0, folder: str | None = None) -> DataFrame:
    """Encode every whole text and write the record files; returns their manifest.

    Documents go to the files in ascending ``doc_id`` order, each followed by
    ``end_id``. The manifest has one row per file: ``file, first_doc, records,
    tokens`` and ``start``, the token IDs in all files before it. A task that is
    run again writes files under new names, and only those of the attempt that
    counts are in the manifest. A null text counts as empty and has the end ID
    alone; an empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    folder = folder or fresh_output_dir(spark, "token-files")
    with open(definition_file, "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())
    name = os.path.abspath(definition_file)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _loaded:
            _loaded.clear()
            _loaded[name] = _Tokenizer(definition.value)
        encoder = _loaded[name]
        end = end_id.to_bytes(encoder.width, "little")
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, out, index, tokens, at = f"part-{uuid.uuid4().hex}.tok", None, [], 0, 8
        for batch in text_slices(batches):
            if out is None:
                out = store.open_output_stream(f"{root}/{path}")
                out.write(MAGIC + struct.pack("<I", encoder.width))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.units.encode(batch.column("text").to_pylist())):
                payload = struct.pack("<q", doc_id) + ids + end
                out.write(frame(payload))
                index.append((doc_id, at, len(payload)))
                at += len(payload) + 16
                tokens += len(ids) // encoder.width + 1
        if out is None:
            return
        out.close()
        with store.open_output_stream(f"{root}/{path}.index") as side:
            side.write(np.array(index, INDEX_ENTRY).tobytes())
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{path}"], "first_doc": [index[0][0]],
                                          "records": [len(index)], "tokens": [tokens]})

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")
    before = Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every record, checked against its checksums.

    ``start`` counts the IDs of all documents before; ``ids`` are packed as
    little-endian unsigned 32-bit integers. Each file is streamed by one task.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["file"])
            with store.open_input_stream(path, buffer_size=1 << 20) as stream:
                head, start, found, size = stream.read(8), row["start"], [], 0
                if head[:4] != MAGIC:
                    raise ValueError(f"not a token file: {row['file']}")
                kind = np.dtype(f"<u{struct.unpack('<I', head[4:])[0]}")
                for payload in read_frames(stream):
                    ids = np.frombuffer(payload, kind, offset=8)
                    found.append((struct.unpack("<q", payload[:8])[0], start, ids.astype("<u4").tobytes()))
                    start, size = start + len(ids), size + 4 * len(ids)
                    if size > 8 << 20:
                        yield _records(found)
                        found, size = [], 0
                if found:
                    yield _records(found)

    files = manifest.select("file", "start")
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def _records(found: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*found)
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                                       pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])


def token_files(docs: DataFrame, definition_file: str) -> DataFrame:
    """Write the record files and return per document, read back from them: ``doc_id, start, n_tokens, ids_crc32``."""
    return read_token_files(write_token_files(docs, definition_file)).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of the whole ``documents`` table with the tokenizer in TOKENIZER_DIR."""
    definition = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files(read_table(spark, folder, "documents"), definition)
