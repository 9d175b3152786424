"""License detection with ordered signature rules.

A rule is a regex with a label, a priority and a keyword that its matches always
contain. Only rules whose keyword occurs in a text are run. Where detections
overlap, priority decides: one that lies inside a detection of higher or equal
priority is suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kohyo.llm.common import lower_ascii, read_table, text_slices, texts_of, utf8_bytes, word_spans

GAP = rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"   # what separates words, in lower-cased UTF-8
WORD = rb"[0-9a-z\x80-\xff]"
SEPARATOR = np.array([re.fullmatch(GAP, bytes([b])) is not None for b in range(256)])

# Phrases that always count, wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# label ; SPDX identifier as a regex, or "-" ; how notices name the license. In names, " " stands for any separators,
# " ?" for some or none, and <3> for "3", "v3", "version 3" or "3.0", with or without a separator before it.
LICENSES = r"""
agpl ; - ; (?:gnu )?affero general public licen[cs]e ; (?:gnu )?agpl
agpl-3.0 ; agpl-3\.0(?:-only|-or-later)?\+? ; (?:gnu )?affero general public licen[cs]e(?: agpl)?<3> ; (?:gnu )?agpl<3> ; version 3 of the (?:gnu )?affero general public licen[cs]e
lgpl ; - ; (?:gnu )?(?:lesser|library) general public licen[cs]e ; (?:gnu )?lgpl
lgpl-2.0 ; lgpl-2\.0(?:-only|-or-later)?\+? ; (?:gnu )?library general public licen[cs]e(?: lgpl)?<2> ; (?:gnu )?lgpl<2>
lgpl-2.1 ; lgpl-2\.1(?:-only|-or-later)?\+? ; (?:gnu )?lesser general public licen[cs]e(?: lgpl)?<2 1> ; (?:gnu )?lgpl<2 1> ; version 2 1 of the (?:gnu )?lesser general public licen[cs]e
lgpl-3.0 ; lgpl-3\.0(?:-only|-or-later)?\+? ; (?:gnu )?lesser general public licen[cs]e(?: lgpl)?<3> ; (?:gnu )?lgpl<3> ; version 3 of the (?:gnu )?lesser general public licen[cs]e
gpl ; - ; (?:gnu )?general public licen[cs]e ; (?:gnu )?gpl
gpl-1.0 ; gpl-1\.0(?:-only|-or-later)?\+? ; (?:gnu )?general public licen[cs]e(?: gpl)?<1> ; (?:gnu )?gpl<1>
gpl-2.0 ; gpl-2\.0(?:-only|-or-later)?\+? ; (?:gnu )?general public licen[cs]e(?: gpl)?<2> ; (?:gnu )?gpl<2> ; version 2 of the (?:gnu )?(?:general public licen[cs]e|gpl)
gpl-3.0 ; gpl-3\.0(?:-only|-or-later)?\+? ; (?:gnu )?general public licen[cs]e(?: gpl)?<3> ; (?:gnu )?gpl<3> ; version 3 of the (?:gnu )?(?:general public licen[cs]e|gpl)
gfdl ; gfdl-1\.[1-3](?:-only|-or-later)? ; (?:gnu )?free documentation licen[cs]e ; (?:gnu )?gfdl
apache ; - ; apache licen[cs]ed? ; apache software licen[cs]e
apache-1.0 ; apache-1\.0 ; apache (?:software )?licen[cs]e<1>
apache-1.1 ; apache-1\.1 ; apache (?:software )?licen[cs]e<1 1>
apache-2.0 ; apache-2\.0 ; apache (?:software )?licen[cs]e<2> ; apache<2> licen[cs]ed? ; apache 2 0 ; asl<2> ; version 2 0 of the apache licen[cs]e
bsd ; - ; bsd licen[cs]ed? ; bsd style licen[cs]e ; berkeley software distribution licen[cs]e
bsd-1-clause ; bsd-1-clause ; bsd 1 clause(?: licen[cs]ed?)? ; (?:1|one) clause bsd(?: licen[cs]ed?)?
bsd-2-clause ; bsd-2-clause ; simplified bsd(?: licen[cs]ed?)? ; freebsd licen[cs]e ; bsd (?:2|two) clause(?: licen[cs]ed?)? ; (?:2|two) clause bsd(?: licen[cs]ed?)?
bsd-3-clause ; bsd-3-clause ; new bsd licen[cs]e ; modified bsd(?: licen[cs]ed?)? ; revised bsd(?: licen[cs]ed?)? ; bsd (?:3|three) clause(?: licen[cs]ed?)? ; (?:3|three) clause bsd(?: licen[cs]ed?)?
bsd-4-clause ; bsd-4-clause ; original bsd licen[cs]e ; bsd (?:4|four) clause(?: licen[cs]ed?)? ; (?:4|four) clause bsd(?: licen[cs]ed?)?
0bsd ; 0bsd ; zero clause bsd(?: licen[cs]ed?)? ; bsd (?:0|zero) clause(?: licen[cs]ed?)? ; 0bsd(?: licen[cs]ed?)?
mit ; mit ; mit licen[cs]ed? ; mit x11 licen[cs]e ; mit style licen[cs]e ; expat licen[cs]e
x11 ; x11 ; x11 licen[cs]e ; x consortium licen[cs]e
mit-0 ; mit-0 ; mit no attribution ; mit 0
isc ; isc ; isc licen[cs]ed? ; internet (?:systems|software) consortium licen[cs]e
zlib ; zlib ; zlib licen[cs]e ; zlib libpng licen[cs]e
libpng ; libpng(?:-2\.0)? ; libpng licen[cs]e
bsl-1.0 ; bsl-1\.0 ; boost software licen[cs]e ; boost licen[cs]e
busl-1.1 ; busl-1\.1 ; business source licen[cs]e ; busl<1 1>
mpl ; - ; mozilla public licen[cs]e
mpl-1.0 ; mpl-1\.0 ; mozilla public licen[cs]e(?: mpl)?<1> ; mpl<1>
mpl-1.1 ; mpl-1\.1 ; mozilla public licen[cs]e(?: mpl)?<1 1> ; mpl<1 1>
mpl-2.0 ; mpl-2\.0(?:-no-copyleft-exception)? ; mozilla public licen[cs]e(?: mpl)?<2> ; mpl<2>
epl ; - ; eclipse public licen[cs]e
epl-1.0 ; epl-1\.0 ; eclipse public licen[cs]e(?: epl)?<1> ; epl v?1 0
epl-2.0 ; epl-2\.0 ; eclipse public licen[cs]e(?: epl)?<2> ; epl v?2 0
edl-1.0 ; - ; eclipse distribution licen[cs]e
eupl ; - ; european union public licen[cs]e ; eupl
eupl-1.1 ; eupl-1\.1 ; european union public licen[cs]e(?: eupl)?<1 1> ; eupl<1 1>
eupl-1.2 ; eupl-1\.2 ; european union public licen[cs]e(?: eupl)?<1 2> ; eupl<1 2>
cddl ; - ; common development and distribution licen[cs]e ; cddl
cddl-1.0 ; cddl-1\.0 ; common development and distribution licen[cs]e(?: cddl)?<1> ; cddl<1>
cddl-1.1 ; cddl-1\.1 ; common development and distribution licen[cs]e(?: cddl)?<1 1> ; cddl<1 1>
cpl-1.0 ; cpl-1\.0 ; common public licen[cs]e
cecill ; cecill-(?:1\.[01]|2\.[01]|b|c) ; cecill(?: [bc])? licen[cs]e ; cecill
artistic ; - ; artistic licen[cs]e
artistic-1.0 ; artistic-1\.0(?:-perl|-cl8)? ; artistic licen[cs]e<1>
artistic-2.0 ; artistic-2\.0 ; artistic licen[cs]e<2>
python-2.0 ; (?:python|psf)-2\.0(?:\.1)? ; python licen[cs]e ; python software foundation licen[cs]e ; psf licen[cs]e
postgresql ; postgresql ; postgresql licen[cs]e
php-3.01 ; php-3\.01 ; php licen[cs]e
ruby ; ruby ; ruby licen[cs]e
openssl ; openssl ; openssl licen[cs]e
unlicense ; unlicense ; the unlicense ; unlicense licen[cs]e
wtfpl ; wtfpl ; wtfpl ; do what the fuck you want to public licen[cs]e
afl-3.0 ; afl-3\.0 ; academic free licen[cs]e ; afl<3>
osl-3.0 ; osl-3\.0 ; open software licen[cs]e<3> ; osl<3>
ms-pl ; ms-pl ; microsoft public licen[cs]e ; ms pl
ms-rl ; ms-rl ; microsoft reciprocal licen[cs]e ; ms rl
ofl-1.1 ; ofl-1\.1(?:-rfn|-no-rfn)? ; sil open font licen[cs]e ; open font licen[cs]e ; ofl<1 1>
ncsa ; ncsa ; university of illinois ncsa open source licen[cs]e ; ncsa licen[cs]e
upl-1.0 ; upl-1\.0 ; universal permissive licen[cs]e
blueoak-1.0.0 ; blueoak-1\.0\.0 ; blue oak model licen[cs]e
mulanpsl-2.0 ; mulanpsl-2\.0 ; mulan (?:psl|permissive software licen[cs]e)<2>
sspl-1.0 ; sspl-1\.0 ; server side public licen[cs]e ; sspl
elastic-2.0 ; elastic-2\.0 ; elastic licen[cs]e
odbl-1.0 ; odbl-1\.0 ; open database licen[cs]e ; open data commons open database licen[cs]e ; odbl
odc-by-1.0 ; odc-by-1\.0 ; open data commons attribution licen[cs]e ; odc by
pddl-1.0 ; pddl-1\.0 ; public domain dedication and licen[cs]e ; pddl
ogl-uk-3.0 ; ogl-uk-3\.0 ; open government licen[cs]e
cc0-1.0 ; cc0-1\.0 ; cc0 ; cc zero ; creative commons zero ; creativecommons org publicdomain zero 1 0
cc-by-nc-nd ; cc-by-nc-nd-[1-4]\.[05] ; cc by nc nd ; creative commons attribution non ?commercial no ?deriv(?:ative)?(?:s|works)? ; creativecommons org licenses by nc nd
cc-by-nc-sa ; cc-by-nc-sa-[1-4]\.[05] ; cc by nc sa ; creative commons attribution non ?commercial share ?alike ; creativecommons org licenses by nc sa
cc-by-nc ; cc-by-nc-[1-4]\.[05] ; cc by nc ; creative commons attribution non ?commercial ; creativecommons org licenses by nc
cc-by-nd ; cc-by-nd-[1-4]\.[05] ; cc by nd ; creative commons attribution no ?deriv(?:ative)?(?:s|works)? ; creativecommons org licenses by nd
cc-by-sa ; cc-by-sa-[1-4]\.[05] ; cc by sa ; creative commons attribution share ?alike ; creativecommons org licenses by sa
cc-by ; cc-by-[1-4]\.[05] ; cc by ; creative commons attribution ; creativecommons org licenses by
"""

# Words before a license name that make it a grant, and the priority they give; a plain mention has MENTION.
MENTION = 50
USES = [
    (80, "(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the |an? )?(?:terms of (?:the )?)?"),
    (70, "(?:subject to|governed by|in accordance with|redistribute it and or modify it under) (?:the )?(?:terms of (?:the )?)?"),
]
BEFORE = 120  # bytes before a name in which these words are looked for

# priority ; label ; opening or typical sentence of the license or notice itself
SENTENCES = """
90 ; mit ; permission is hereby granted free of charge to any person obtaining a copy of this software
90 ; bsd ; redistribution and use in source and binary forms with or without modification are permitted
90 ; isc ; permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
90 ; zlib ; this software is provided as is without any express or implied warranty in no event will the authors be held liable
90 ; unlicense ; this is free and unencumbered software released into the public domain
90 ; gpl ; this program is free software you can redistribute it and or modify it
90 ; bsl-1.0 ; permission is hereby granted free of charge to any person or organization obtaining a copy of the software
60 ; public-domain ; (?:released|placed|dedicated) (?:in|into|to) the public domain
40 ; all-rights-reserved ; all rights reserved
40 ; proprietary ; proprietary and confidential
"""
COMMON = {"licen", "licenses", "the", "public", "version", "software", "this", "with"}  # too frequent to tell rules apart


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keyword: bytes
    regex: re.Pattern


def _words(pattern: str) -> bytes:
    """A pattern over words: each space stands for separators, and a match begins and ends with whole words."""
    optional = pattern.encode().replace(b" ?", b"\0").replace(b" ", GAP).replace(b"\0", rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]*")
    return b"(?<!" + WORD + b")" + optional + b"(?!" + WORD + b")"


def _versions(name: str) -> str:
    """``<2 1>`` in a name as a pattern for the ways to write a version; a final 0 may be left out."""
    return re.sub("<([0-9])( [0-9])?>", lambda m: f"(?:(?: licen[cs]e)? version| ?v)? ?{m[1]}{m[2] or '(?: 0)?'}", name)


def keyword(name: str) -> bytes:
    """The most telling run of letters and digits that every match of a pattern over words contains."""
    fixed, inner = name, None
    while fixed != inner:
        inner, fixed = fixed, re.sub(r"\(\?:[^()]*\)\??|\[[^]]*\]\??|<[^>]*>|[a-z0-9 ]\?", "|", fixed)
    return max(re.findall("[a-z0-9]+", fixed), key=lambda word: (word not in COMMON, len(word))).encode()


@cache
def rules() -> list[Rule]:
    """All rules, the highest priority first."""
    found = []
    for line in LICENSES.strip().splitlines():
        label, spdx, *names = line.split(" ; ")
        found += [Rule(label, MENTION, keyword(name), re.compile(_words(_versions(name)))) for name in names]
        if spdx != "-":  # also as a later part of an expression such as "(MIT OR Apache-2.0)"
            found.append(Rule(label, 100, b"spdx", re.compile(
                rb"spdx-license-identifier:[ \t(]*(?:[0-9a-z.+-]+[ \t()]+(?:or|and|with)[ \t(]+)*(" + spdx.encode() + rb")(?![0-9a-z+-]|\.[0-9])")))
    for line in SENTENCES.strip().splitlines():
        priority, label, sentence = line.split(" ; ")
        found.append(Rule(label, int(priority), keyword(sentence), re.compile(_words(sentence))))
    return sorted(found, key=lambda rule: -rule.priority)


@cache
def _uses() -> list[tuple[int, re.Pattern]]:
    return [(priority, re.compile(_words(before.rstrip()).removesuffix(b"(?!" + WORD + b")") + b"$")) for priority, before in USES]


def _with_use(text: bytes, start: int, end: int, rule: Rule) -> tuple[int, int, str, int]:
    """A detection; a license name is widened by the words that grant the license, and takes their priority."""
    if rule.priority == MENTION:
        for priority, before in _uses():
            if match := before.search(text, max(0, start - BEFORE), start):
                return match.start(), end, rule.label, priority
    return start, end, rule.label, rule.priority


@cache
def _phrases() -> list[tuple[str, bytes, re.Pattern]]:
    return [(label, phrase.split()[0].encode(), re.compile(_words(phrase))) for phrase, label in PHRASES.items()]


def unsuppressed(found: list[tuple[int, int, str, int]]) -> list[tuple[int, int, str, int]]:
    """The detections that no other of higher priority, or of equal priority and greater length, contains."""
    kept: list[tuple[int, int, str, int]] = []
    starts, ends = [], []  # of the kept spans that no other kept one contains; both ascend
    for start, end, label, priority in sorted(found, key=lambda d: (-d[3], d[0] - d[1], d[0], d[2])):
        before = bisect_right(starts, start)
        if before and end <= ends[before - 1]:
            continue
        kept.append((start, end, label, priority))
        first = bisect_left(starts, start)
        inside = slice(first, bisect_right(ends, end, lo=first))
        starts[inside], ends[inside] = [start], [end]
    return sorted(kept)


def detect(text: bytes) -> list[tuple[int, int, str, int]]:
    """``(start, end, label, priority)`` of the detections in a lower-cased text that no other suppresses."""
    present = {keyword for keyword in {rule.keyword for rule in rules()} if keyword in text}
    return unsuppressed([_with_use(text, *match.span(match.re.groups), rule)
                         for rule in rules() if rule.keyword in present for match in rule.regex.finditer(text)])


DETECTIONS = "array<struct<start_word:long,end_word:long,label:string,priority:int>>"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses of every whole text.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score, detections``. A word is a run of digits, letters a-z after
    lower-casing A-Z, or non-ASCII characters, counted from 0. ``n_base`` counts
    the places of the base phrases, ``first_word`` and ``last_word`` are their
    smallest and largest start (null without any). ``labels`` adds the rules'
    labels. ``score`` is the highest priority among the detections over 100, at
    least 0.5 with a base phrase, else 0. A null text counts as empty.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = utf8_bytes(batch.column("text"))
            data = lower_ascii(data)
            words = word_spans(data, offsets, SEPARATOR)
            whole, rows = data.tobytes(), []
            for row, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                text = whole[offsets[row]:offsets[row + 1]]
                starts = words.starts[words.bounds[row]:words.bounds[row + 1]]

                def nth(position: int) -> int:
                    return int(np.searchsorted(starts, position + offsets[row]))

                base = [(nth(match.start()), label) for label, keyword, regex in _phrases() if keyword in text
                        for match in regex.finditer(text)]
                spans = detect(text)
                base_labels = {label for _, label in base}
                places = [at for at, _ in base]
                rows.append({
                    "doc_id": doc_id, "n_words": len(starts), "n_base": len(base),
                    "first_word": min(places, default=None), "last_word": max(places, default=None),
                    "base_labels": ",".join(sorted(base_labels)),
                    "labels": ",".join(sorted(base_labels | {label for _, _, label, _ in spans})),
                    "score": max([priority / 100 for *_, priority in spans] + [0.5] * bool(base), default=0.0),
                    "detections": [{"start_word": nth(start), "end_word": nth(end), "label": label, "priority": priority}
                                   for start, end, label, priority in spans],
                })
            yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)

    return texts_of(docs).mapInArrow(scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                           f"base_labels string, labels string, score double, detections {DETECTIONS}")


SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("detections", pa.list_(pa.struct([("start_word", pa.int64()), ("end_word", pa.int64()), ("label", pa.string()),
                                       ("priority", pa.int32())])))])


def licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses in the whole ``documents`` table."""
    return scan_licenses(read_table(spark, folder, "documents"))
