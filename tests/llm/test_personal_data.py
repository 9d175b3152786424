"""Identifiers against a plain scan of random texts."""

import hashlib
import random
import re

from kohyo.llm.sanitisation import personal_data_report

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "ip": kind != "ip" or all(int(part) <= 255 for part in text.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def scan(text):
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text) if valid(kind, m[0])]
    counts = [sum(f[2] == kind for f in found) for kind in PATTERNS]
    written = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
    return (*counts, hashlib.sha256(written.encode()).hexdigest())


def test_identifiers_match_a_plain_scan(spark):
    """Made-up pieces of addresses and numbers, zeros among them, joined at random."""
    rng = random.Random(2)
    pieces = ["10.0.0.1", "0.0.0.0", "192.168.000.1", "255.255.255.256", "1.2.3", ".", "@", "a", "b-c", "é", "😀", " ", "-", "+", "(", ")", "0", "00",
              "4111 1111 1111 1111", "4111111111111111", "378282246310005", "+49 30 1234567", "+1 (555) 010-9999", "x@y.example", "me@a-b.co.example", "7", "123"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in personal_data_report(docs).collect()}
    assert found == {i: scan(text) for i, text in enumerate(texts)}
