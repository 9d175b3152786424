"""Encoders against the public tokenizer libraries, and the record files' own checks."""

import io
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from kohyo.llm.byte_bpe import SPLIT, ByteBpe, decode_ids, encode_texts
from kohyo.llm.token_files import frame, read_frames, read_token_files, token_files, write_token_files

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_reference_encoder_and_decode_to_the_text(odd_docs):
    with open(RANKS, "rb") as file:
        expected = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ByteBpe(file.read()).ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = decode_ids(encode_texts(odd_docs, RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    assert sorted(encode_texts(odd_docs, RANKS, decoded=True).collect()) == sorted(rows)
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == expected.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded) == texts[row.doc_id].encode()


def test_files_hold_all_ids_in_order(odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(DEFINITION)
    tokenizer.encode_special_tokens = True
    expected, start = [], 0
    for row in odd_docs.orderBy("doc_id").collect():
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_files(odd_docs, DEFINITION).collect()) == expected
    assert token_files(no_docs, DEFINITION).count() == 0


def test_index_points_at_records_and_damage_is_noticed(odd_docs):
    manifest = write_token_files(odd_docs, DEFINITION)
    path = manifest.first().file.removeprefix("file:")
    entry = np.fromfile(path + ".index", [("doc_id", "<i8"), ("offset", "<u8"), ("length", "<u8")])[-1]
    with open(path, "rb") as file:
        file.seek(int(entry["offset"]))
        payload = next(read_frames(file))
    assert len(payload) == entry["length"] and int.from_bytes(payload[:8], "little") == entry["doc_id"]
    damaged = bytearray(frame(b"payload"))
    damaged[14] ^= 1
    with pytest.raises(ValueError):
        next(read_frames(io.BytesIO(bytes(damaged))))
    assert read_token_files(manifest).count() == odd_docs.count()
