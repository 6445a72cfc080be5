"""Finds secrets in text: passwords and keys given to names, cloud access keys, tokens and long hexadecimal strings.

One Aho-Corasick pass over a text finds every keyword. Only at a hit does an anchored regular expression
look further, and tokens that carry a checksum must pass it. Hexadecimal strings have no keyword; a run
of sixteen digits is their anchor.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

# Base kinds in their order, and the token kinds that the checksum adds.
KINDS = ("assign", "access", "hex", "token")

SPANS = "spans array<struct<start: int, stop: int, kind: string, base: boolean>>"

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Prefix, 30 characters, and the CRC-32 of those in six base-62 digits.
_TOKEN = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "api_key", "apikey"), "assign"),
    "akia": "access",
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), "token"),
}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def find_secrets(documents: DataFrame) -> DataFrame:
    """doc_id and ``spans`` of every row: start and end (exclusive) in characters, by start, then kind.

    ``assign``: a value of 12 characters or more given to a name such as password or api_key; ``access``: AKIA and
    14 capitals or digits at least; ``hex``: 16 lower-case hexadecimal digits or more; ``token`` (not base): a service
    token whose checksum holds. Spans of one kind don't overlap. Null and empty texts have none.
    """
    return documents.select("doc_id", "text").mapInArrow(_scan, f"doc_id long, {SPANS}")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = ahocorasick.Automaton()
    for word, kind in _KEYWORDS.items():
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string()), ("base", pa.bool_())]))
    for batch in batches:
        found = [[dict(zip(("start", "stop", "kind", "base"), s, strict=True)) for s in text_secrets(text.as_py() or "", automaton)] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found, kind)], names=["doc_id", "spans"])


def text_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str, bool]]:
    """(start, end, kind, base) of each secret in ``text``."""
    spans = [(m.start(), m.end(), "hex", True) for m in _HEX.finditer(text)]
    # The one letter whose lower case has another length would shift all positions behind it.
    lower = text.replace("İ", "i").lower()
    ends = {"assign": 0, "access": 0, "token": 0}
    hits = sorted((last + 1 - length, kind) for last, (kind, length) in automaton.iter(lower))
    for start, kind in hits:
        if start < ends[kind]:
            continue
        if kind == "assign" and (m := _ASSIGN.match(text, start)):
            ends[kind] = m.end()
            if len(m[1]) >= 12:
                spans.append((start, m.end(), kind, True))
        elif kind == "access" and (m := _ACCESS.match(text, start)):
            ends[kind] = m.end()
            if len(m[0]) >= 18:
                spans.append((start, m.end(), kind, True))
        elif kind == "token" and (m := _TOKEN.match(text, start)) and m[2] == checksum(m[1]):
            ends[kind] = m.end()
            spans.append((start, m.end(), kind, False))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def checksum(body: str) -> str:
    """CRC-32 of a token's body in six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits
