"""Find secrets in texts, and confirm encoded ones by their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of findings, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "key", "token")

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Hexadecimal digits that may be a key, in either letter case.
HEX_KEY = re.compile(r"[0-9A-Fa-f]{32,}")
#: White space and slashes as they stand in JSON and source strings.
ESCAPED = re.compile(r"\\+(?:[nrt]|(?=/))")
#: A text form of a key between its two marker lines.
ARMOURED = re.compile(
    rf"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]|{ESCAPED.pattern})+)-----END \1-----"
)
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
#: Begins only where a run of token characters does, so each run is read once.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")

INTEGER, BYTES, NAME, SEQUENCE = 0x02, 0x04, 0x06, 0x30
OPENSSH = b"openssh-key-v1\0"

Span = tuple[str, int, int]


def _decoded(text: str) -> bytes | None:
    """Base64 of either alphabet, with or without padding."""
    text = re.sub(r"[\s=]+", "", text).translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER elements that fill ``data`` exactly, or None."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length > 0x80:
            size = length - 0x80
            length, at = int.from_bytes(data[at : at + size], "big"), at + size
        elif length == 0x80:
            return None
        if at + length > len(data):
            return None
        out.append((tag, data[at : at + length]))
        at += length
    return out


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is the encoding of a private key: its nested lengths must fit throughout."""
    if data.startswith(OPENSSH):
        return len(data) >= len(OPENSSH) + 4 + int.from_bytes(data[len(OPENSSH) : len(OPENSSH) + 4], "big")
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    parts = _elements(outer[0][1]) or []
    tags = [tag for tag, _ in parts]
    if tags[:3] == [INTEGER, SEQUENCE, BYTES]:  # any algorithm: version, algorithm, key
        algorithm = _elements(parts[1][1])
        return bool(algorithm) and algorithm[0][0] == NAME and _elements(parts[2][1]) is not None
    if tags[:2] == [INTEGER, BYTES]:  # elliptic curve
        return parts[0][1] == b"\1" and len(parts[1][1]) >= 16
    return len(tags) in (6, 9) and set(tags) == {INTEGER}  # RSA and DSA


def is_signed_token(header: str, payload: str) -> bool:
    """Whether the parts are JSON objects, and the header names an algorithm."""
    try:
        head, body = (json.loads(_decoded(x) or b"") for x in (header, payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(body, dict) and isinstance(head.get("alg"), str)


def find_secrets(text: str | None) -> list[Span]:
    """Kind, start and end (code points, end exclusive) of all findings, by start."""
    text = text or ""
    found: list[Span] = []
    small = text.lower()
    if any(word in small for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    digits = {m.span() for pattern in (HEX, HEX_KEY) for m in pattern.finditer(text)}
    found += [("key", a, b) for a, b in digits if is_private_key(bytes.fromhex(text[a : b - (b - a) % 2]))]
    armoured = [m.span() for m in ARMOURED.finditer(text) if is_private_key(_decoded(ESCAPED.sub("", m[2])) or b"")]
    found += [("key", *span) for span in armoured]
    for m in ENCODED.finditer(text):
        if not any(a <= m.start() < b for a, b in armoured) and is_private_key(_decoded(m[0]) or b""):
            found.append(("key", *m.span()))
    if "eyJ" in text:
        found += [("token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t)] for t in batch["text"]]
        yield pd.DataFrame({"id": batch["id"], "spans": spans})


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ``spans`` (kind, start, end) of secrets in each text, by start.

    ``assign``: a value given to a name like password; ``access``: an access key id;
    ``hex``: a long hexadecimal number; ``key``: base64 or hexadecimal digits that decode to a private key;
    ``token``: a signed token whose header and payload parse.  One row for each input row; null texts
    have no findings.  Other columns are left out.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = docs.mapInPandas(_scanned, f"id {kind}, spans array<struct<kind: string, start: long, end: long>>")
    return found.withColumnRenamed("id", id_column)
