"""Find secrets in texts: by pattern, and by decoding what looks like an encoded key.

Patterns find assignments (``password = ...``), access key ids and long hex runs. Beyond
them, base64 and hex runs are decoded and reported only if the bytes have the structure of
a private key or a signed token: nested lengths that add up, known headers, valid JSON.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Kinds in the order in which spans with the same start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "pem", "key", "jwt")

PEM = re.compile(r"-----BEGIN ((?:[A-Z0-9]+ )*PRIVATE KEY)-----([A-Za-z0-9+/=\s\\]+)-----END \1-----")
# JSON and settings files write the line ends of a key as escapes, and some escape slashes too.
ESCAPE = re.compile(r"\\+[nr]?")
JWT = re.compile(r"(?<![\w-])(eyJ[\w-]+)\.(eyJ[\w-]+)\.([\w-]*)", re.ASCII)
# The shortest private keys (32-byte curves) take over 40 characters in base64.
BASE64_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
# The next line of base64 that was wrapped, with plain or escaped line ends.
NEXT_LINE = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[ \t]*([A-Za-z0-9+/]+={0,2})")
HEX_RUN = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{60,}")

OPENSSH_MAGIC = b"openssh-key-v1\0"
# DER tags of what private keys are made of.
INTEGER, OCTETS, IDENTIFIER, SEQUENCE = 0x02, 0x04, 0x06, 0x30
# Object identifiers of encryption by password begin so (PKCS #5 and PKCS #12).
BY_PASSWORD = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each DER item in ``data``; None unless their lengths fill it exactly."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size = int.from_bytes(data[at : at + width], "big")
            at += width
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_der_private_key(data: bytes) -> bool:
    """A sequence of a version and RSA numbers, a wrapped key or a curve's secret, or a key under a password."""
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    parts = der_items(outer[0][1])
    if not parts or len(parts) < 2:
        return False
    if parts[0][0] == SEQUENCE:
        how = der_items(parts[0][1]) or [(0, b"")]
        return len(parts) == 2 and parts[1][0] == OCTETS and how[0][0] == IDENTIFIER and how[0][1].startswith(BY_PASSWORD)
    if parts[0] not in ((INTEGER, b"\0"), (INTEGER, b"\1")):
        return False
    tags = [tag for tag, _ in parts]
    if tags[1] == OCTETS:
        return parts[0][1] == b"\1" and len(parts[1][1]) >= 16
    if tags[1] == SEQUENCE:
        return len(tags) > 2 and tags[2] == OCTETS and bool(der_items(parts[1][1]))
    return len(tags) >= 6 and set(tags[:6]) == {INTEGER}


def is_openssh_key(data: bytes) -> bool:
    """The magic words, then three length-prefixed fields, then a number of keys."""
    if not data.startswith(OPENSSH_MAGIC):
        return False
    at = len(OPENSSH_MAGIC)
    for _ in range(3):
        size = int.from_bytes(data[at : at + 4], "big")
        at += 4 + size
        if at + 4 > len(data):
            return False
    return 1 <= int.from_bytes(data[at : at + 4], "big") <= 64


def is_key(data: bytes) -> bool:
    """A private key, or a PEM file of one that was itself encoded."""
    if data.startswith(b"-----BEGIN"):
        return any(is_key(from_base64(ESCAPE.sub("", m[2]))) for m in PEM.finditer(data.decode("latin-1")))
    return is_openssh_key(data) or is_der_private_key(data)


def from_base64(text: str) -> bytes:
    """Decoded bytes of plain or URL-safe base64, with or without padding; empty if it isn't any."""
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def is_signed_token(header: str, payload: str) -> bool:
    """The header is JSON that names its algorithm, and the payload is a JSON object."""
    try:
        head, body = json.loads(from_base64(header)), json.loads(from_base64(payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def wrapped_ends(text: str, start: int, end: int) -> list[int]:
    """Where base64 that goes on in lines as long as its first may end: with its last line, or before a shorter one."""
    ends, full = [end], True
    while full and (m := NEXT_LINE.match(text, ends[-1])) and len(m[1]) <= end - start:
        full = len(m[1]) == end - start
        ends.append(m.end())
    return ends[:0:-1][:2]


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def structural_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    if "-----BEGIN" in text:
        found += [("pem", *m.span()) for m in PEM.finditer(text) if is_key(from_base64(ESCAPE.sub("", m[2])))]
    inside = [(start, end) for _, start, end in found]
    if "eyJ" in text:
        found += [("jwt", *m.span()) for m in JWT.finditer(text) if is_signed_token(m[1], m[2])]
    tried = 0  # wrapped lines up to here belong to a block that was looked at from its first line
    for m in BASE64_RUN.finditer(text):
        start, end = m.span()
        if text[start] in "nr" and text[start - 1 : start] == "\\":
            start += 1  # the letter belongs to an escaped line end
        if any(a <= start < b for a, b in inside):
            continue
        ends = [end]
        if start >= tried:
            ends += wrapped_ends(text, start, end)
            tried = max(ends)
        # Keys open with a DER sequence ("M" in base64), the OpenSSH magic ("b") or a PEM marker ("L").
        if text[start] in "MbL":
            for end in ends:
                if is_key(from_base64(ESCAPE.sub("", text[start:end]))):
                    found.append(("key", start, end))
                    inside.append((start, end))
                    break
    for m in HEX_RUN.finditer(text):
        if len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0])):
            found.append(("key", *m.span()))
    return found


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of ``text`` by start, then kind; code points, end exclusive."""
    spans = pattern_spans(text) + structural_spans(text) if text else []
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end), to ``docs``; such a column is replaced.

    Null and empty texts have none. Each text is read whole, in the task that holds its row.
    """

    @F.pandas_udf(SPAN_TYPE)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(t)] for t in texts])

    return docs.withColumn("secrets", scan(F.col(text_col)))


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
