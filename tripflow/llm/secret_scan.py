"""Find secrets in whole texts: assignments, access ids, long hex runs, keys and signed tokens.

Three kinds come from their spelling alone: ``assign`` (a credential word,
``=`` or ``:``, and a value), ``access`` (cloud access ids) and ``hex`` (long
lower-case runs).  Three more are reported only after their structure has been
confirmed, so ordinary long words never count:

- ``der``: base64 or hex text that decodes to a private key in ASN.1 DER (RSA,
  DSA, elliptic curve or PKCS #8), every nested length fitting exactly;
- ``ssh``: the same for the OpenSSH private key format;
- ``token``: a signed web token whose header names its algorithm and whose
  payload is a JSON object.

Spans are in code points, end exclusive.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "der", "ssh", "token")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
# A key starts with a DER sequence (0x30) or the OpenSSH magic word.  Line breaks may be escaped, as
# in JSON, and lines indented, as in YAML.
KEY_LINE = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?=M|b3BlbnNzaC1rZXkt)[A-Za-z0-9+/]{40,}+")
MORE_LINES = re.compile(r"(?:(?:\r?\n|(?:\\++r)?\\++n)(?:[ \t]|\\++t)*+[A-Za-z0-9+/]++)*+={0,2}")
LINE = re.compile(r"(?:\\++[nrt]|[ \t\r\n])*+([A-Za-z0-9+/]++)")
# A whole PEM file that was encoded once more, as orchestration and build settings hold it.
WRAPPED_LINE = re.compile(r"(?<![A-Za-z0-9+/])LS0tLS1CRUdJTi[A-Za-z0-9+/]{40,}+")
HEX_RUN = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{80,}+")
TOKEN_RUN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{12,}+)\.([A-Za-z0-9_-]{2,}+)"
                       r"\.([A-Za-z0-9_-]*+)")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
SSH_MAGIC = b"openssh-key-v1\x00"


def der_element(data: bytes, at: int, limit: int) -> tuple[int, int, int]:
    """Tag, content start and end of the element at ``at``; ValueError if it exceeds ``limit``."""
    if at + 2 > limit:
        raise ValueError("cut off")
    tag, length, start = data[at], data[at + 1], at + 2
    if length >= 0x80:
        width = length & 0x7F
        if not 1 <= width <= 4 or start + width > limit:
            raise ValueError("bad length")
        length = int.from_bytes(data[start:start + width], "big")
        start += width
    if start + length > limit:
        raise ValueError("longer than what holds it")
    return tag, start, start + length


def der_private_key(data: bytes) -> int:
    """Length of the DER private key at the start of ``data``; 0 if there is none."""
    try:
        tag, at, end = der_element(data, 0, len(data))
        if tag != SEQUENCE:
            return 0
        parts = []
        while at < end:
            tag, start, stop = der_element(data, at, end)
            parts.append((tag, start, stop))
            at = stop
        tags = [tag for tag, _, _ in parts]
        if len(parts) < 2 or tags[0] != INTEGER or data[parts[0][1]:parts[0][2]] not in (b"\0", b"\1"):
            return 0
        if set(tags) == {INTEGER} and len(parts) in (6, 9):   # DSA or RSA numbers
            return end
        if tags[1] == OCTETS and 16 <= parts[1][2] - parts[1][1] <= 66:   # elliptic curve
            return end
        if tags[1:3] == [SEQUENCE, OCTETS]:   # PKCS #8 names the algorithm, then wraps the key
            inner, _, _ = der_element(data, parts[1][1], parts[1][2])
            return end if inner == OBJECT_ID else 0
    except ValueError:
        pass
    return 0


def ssh_private_key(data: bytes) -> int:
    """Length of the OpenSSH private key at the start of ``data``; 0 if there is none."""
    if not data.startswith(SSH_MAGIC):
        return 0

    def number(at: int) -> int:
        if at + 4 > len(data):
            raise ValueError("cut off")
        return int.from_bytes(data[at:at + 4], "big")

    try:
        at = len(SSH_MAGIC)
        for _ in range(3):   # cipher, key derivation and its options
            at += 4 + number(at)
        keys, at = number(at), at + 4
        if not 1 <= keys <= 64:
            return 0
        for _ in range(keys + 1):   # public keys, then the private part
            at += 4 + number(at)
        return at if at <= len(data) else 0
    except ValueError:
        return 0


def _may_be_key(data: bytes) -> bool:
    """Whether the first bytes allow a key, to spare decoding long other data from each line."""
    width = data[1] & 0x7F if data[1] >= 0x80 else 0
    return data.startswith(SSH_MAGIC) or (data[0] == SEQUENCE and width <= 4
                                          and data[2 + width] == INTEGER)


def _key_kind(data: bytes) -> tuple[str, int]:
    if length := der_private_key(data):
        return "der", length
    return "ssh", ssh_private_key(data)


def _json_object(part: str) -> dict:
    try:
        value = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return {}
    return value if isinstance(value, dict) else {}


def _decoded(lines: list[re.Match]) -> bytes:
    plain = "".join(line[1] for line in lines)
    whole = len(plain) // 4 * 4
    return base64.b64decode(plain[:whole] + (plain[whole:] + "==")[:4] * (len(plain) % 4 > 1))


def confirmed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Keys and tokens whose decoded structure holds."""
    end = 0
    while match := KEY_LINE.search(text, end):
        end = match.end()
        if not _may_be_key(base64.b64decode(match[0][:40])):
            continue
        run_end = MORE_LINES.match(text, end).end()
        lines = list(LINE.finditer(text, match.start(), run_end))
        kind, length = _key_kind(_decoded(lines))
        if length:
            left = -(-length * 4 // 3)   # base64 characters that hold the key
            for line in lines:
                end = line.start(1) + min(left, len(line[1]))
                left -= len(line[1])
                if left <= 0:
                    break
            while length % 3 and end < run_end and text[end] == "=":
                end += 1
            yield kind, match.start(), end
    for match in WRAPPED_LINE.finditer(text):
        end = MORE_LINES.match(text, match.end()).end()
        inside = _decoded(list(LINE.finditer(text, match.start(), end))).decode("latin-1")
        for kind, _, _ in islice(confirmed_spans(inside), 1):
            yield kind, match.start(), end
    for match in HEX_RUN.finditer(text):
        if match[0][:2] in ("30", "6f", "6F"):
            kind, length = _key_kind(binascii.unhexlify(match[0][:len(match[0]) // 2 * 2]))
            if length:
                yield kind, match.start(), match.start() + 2 * length
    for match in TOKEN_RUN.finditer(text):
        header = _json_object(match[1])
        algorithm = header.get("alg")
        if isinstance(algorithm, str) and (match[3] or algorithm.lower() == "none") \
                and _json_object(match[2]):
            yield "token", match.start(), match.end()


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans of one text, by start, then in the order of ``KINDS``."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += confirmed_spans(text)
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end).

    Documents without a secret, null and empty texts get an empty array.
    Repeated rows are scanned each by itself; other columns are left out.
    """
    picked = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    span = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    schema = picked.select(id_column, F.lit(None).cast(span).alias("spans")).schema
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                     ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), span))
                      for span in secret_spans(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans_type)],
                                             names=schema.names)

    return picked.mapInArrow(scan, schema)
