"""Independent units of a text for byte-level BPE, with encodings remembered per unit.

Byte-level BPE splits text by a pattern that never continues over a change from
ink to white space. A white-space run with the ink after it can therefore be
encoded alone, and most units of a corpus repeat.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

SPACE = "\t-\r \x85\xa0  -     　"  # Unicode's White_Space characters
UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
REMEMBERED = 250_000  # units kept per Python worker, about 60 MB


class UnitEncoder:
    """Encode texts by way of their distinct units; ``encode_new`` pairs new units with packed token IDs."""

    def __init__(self, encode_new: Callable[[list[str]], Iterable[tuple[str, bytes]]], remembered: int = REMEMBERED):
        self.encode_new, self.remembered = encode_new, remembered
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        units = [UNITS.findall(text) for text in texts]
        new = list(set().union(*units).difference(self.known))
        if len(self.known) + len(new) > self.remembered:
            self.known.clear()
            new = list(set().union(*units))
        self.known.update(self.encode_new(new))
        return [b"".join(map(self.known.__getitem__, found)) for found in units]
