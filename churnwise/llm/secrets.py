"""Finding credentials in whole texts, with structural confirmation of encoded keys.

Three plain patterns report assignments, access keys and long hex strings as they
stand. Private keys and signed tokens are only reported once their content has
been decoded and its structure holds: nested DER lengths of the known key forms,
the length-prefixed fields of an OpenSSH key, or the JSON header of a JWT. Text that
is itself encoded, such as a key file in a cluster's secret, is decoded and searched too.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.batches import slices

#: Kinds in report order; the first three are plain patterns, the others confirmed structures.
KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "jwt")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LEAST_VALUE = 8

_B64 = "A-Za-z0-9+/"
#: DER keys start with a SEQUENCE, so their base64 form starts with M; OpenSSH keys with their magic.
_START = rf"(?:(?<![{_B64}])|(?<=\\[nrt]))"
_DER_B64 = re.compile(rf"{_START}M[{_B64}]{{39,}}")
_DER_HEX = re.compile(r"(?<![0-9A-Fa-f])30(?:[0-9a-f]{62,}|[0-9A-F]{62,})")
_SSH = re.compile(rf"{_START}b3BlbnNzaC1rZXktdjE[{_B64}]+(?:\r?\n[{_B64}]+)*={{0,2}}")
#: What may part the lines of a key: comment or quotation marks at line starts, white space, escapes as in
#: JSON strings, HTML line breaks, and the quotes around lines that are quoted one by one.
_GAP = r"""(?:\n[ \t]*(?:\#+|//+|>+|\*+|;+|--)[ \t]+|\s|\\+[nrt]|<br\s*/?>|["'`]\s*(?:[+.,\\]\s*)?["'`])"""
_LINE = re.compile(rf"{_GAP}*+([{_B64}]+)")
_LINES = re.compile(rf"[{_B64}]++(?:{_GAP}++[{_B64}]++)*+")
_NO_DATA = re.compile(rf"{_GAP}|=")
_REST = re.compile(rf"[{_B64}]*={{0,2}}")
#: Base64 or hex that may hold a text with a key in it, and what no text holds.
_ENCODED = re.compile(rf"{_START}[{_B64}]{{60,}}")
_ALL_HEX = re.compile(r"(?:[0-9a-f]{2}|[0-9A-F]{2})+")
_NO_TEXT = re.compile(rb"[\x00-\x08\x0B\x0C\x0E-\x1F]")
NESTED = 3  # encodings around a text that are taken off, one after another
_JWT = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

_INTEGER, _OCTETS, _OID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30
#: Object identifiers of password-based encryption start with these bytes (PKCS#5 and PKCS#12).
_BY_PASSWORD = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))

FOUND_SCHEMA = "spans array<struct<kind:string,start:int,end:int>>"
_FOUND_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _decode(text: str) -> bytes:
    text = _NO_DATA.sub("", text).replace("-", "+").replace("_", "/")
    text = text[:len(text) - (len(text) % 4 == 1)]
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except binascii.Error:
        return b""


def der_items(data: bytes, exact: bool = True) -> list[tuple[int, bytes]] | None:
    """(tag, content) of consecutive DER values whose lengths fill the data; one value only if not ``exact``."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length = data[at], data[at + 1]
        at += 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length = int.from_bytes(data[at:at + size])
            at += size
        if at + length > len(data):
            return None
        items.append((tag, data[at:at + length]))
        at += length
        if not exact:
            break
    return items


def is_der_key(data: bytes) -> bool:
    """A PKCS#1, SEC1 or PKCS#8 private key, encrypted or not, whose nested lengths all agree."""
    outer = der_items(data, exact=False)
    fields = der_items(outer[0][1]) if outer and outer[0][0] == _SEQUENCE else None
    if fields and [tag for tag, _ in fields] == [_SEQUENCE, _OCTETS]:
        method = der_items(fields[0][1])
        return bool(method) and method[0][0] == _OID and method[0][1].startswith(_BY_PASSWORD)
    if not fields or fields[0][0] != _INTEGER or len(fields[0][1]) != 1:
        return False
    tags = [tag for tag, _ in fields]
    if len(fields) >= 9 and set(tags[:9]) == {_INTEGER}:
        return True
    if len(fields) >= 2 and fields[0][1] == b"\x01" and tags[1] == _OCTETS and len(fields[1][1]) >= 16:
        return True
    if len(fields) >= 3 and tags[1:3] == [_SEQUENCE, _OCTETS]:
        algorithm = der_items(fields[1][1])
        return bool(algorithm) and algorithm[0][0] == _OID
    return False


def der_key_size(start: bytes) -> int:
    """Bytes of the SEQUENCE that starts here if a version number or an encryption method comes first in it; else 0."""
    size = start[1] & 0x7F if start[1] & 0x80 else 0
    first = start[2 + size:4 + size]
    if start[0] != _SEQUENCE or size > 4 or not (first == bytes([_INTEGER, 1]) or first[:1] == bytes([_SEQUENCE])):
        return 0
    return 2 + size + (int.from_bytes(start[2:2 + size]) if size else start[1])


def ssh_key_size(data: bytes) -> int:
    """Bytes of an OpenSSH key with its public keys and the private part; more than there are if it is cut off."""
    at = len(b"openssh-key-v1\0")
    for _ in range(3):
        at += 4 + int.from_bytes(data[at:at + 4])
    keys, at = int.from_bytes(data[at:at + 4]), at + 4
    for _ in range(keys + 1):
        at += 4 + int.from_bytes(data[at:at + 4])
    return at


def is_ssh_key(data: bytes) -> bool:
    """The OpenSSH magic, then cipher, key derivation and options as length-prefixed strings."""
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return False
    at = len(magic)
    for _ in range(3):
        at += 4 + int.from_bytes(data[at:at + 4])
        if at + 4 > len(data):
            return False
    return 1 <= int.from_bytes(data[at:at + 4]) <= 16


def is_jwt(text: str) -> bool:
    """Header and payload are JSON objects and the header names an algorithm."""
    try:
        header, payload = (json.loads(_decode(part)) for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(payload, dict)


def _encoded_end(text: str, at: int, size: int) -> int:
    """Where the base64 form of ``size`` bytes ends that starts at a place and may run over several lines; 0 if cut off."""
    left = -(-size * 4 // 3)
    while line := _LINE.match(text, at):
        if left <= len(line[1]):
            return _REST.match(text, line.start(1) + left).end()
        left, at = left - len(line[1]), line.end()
    return 0


def _wrapped_end(text: str, at: int) -> int:
    """Where base64 ends that starts at a place and is wrapped into lines of one width, the last of which may be shorter."""
    line = _LINE.match(text, at)
    width = len(line[1])
    while len(line[1]) == width and (below := _LINE.match(text, line.end())) and len(below[1]) <= width:
        line = below
    return _REST.match(text, line.end()).end()


def _kind_inside(encoded: str, nested: int) -> str | None:
    """The kind of the first key in the text that base64 or hex stands for; None if it stands for no text or holds no key."""
    forms = [_decode] + [bytes.fromhex] * bool(_ALL_HEX.fullmatch(encoded))
    for decode in forms:
        if not _NO_TEXT.search(decode(encoded[:60])):
            for kind, _, _ in _encoded_keys(decode(encoded).decode("latin-1"), nested - 1):
                return kind
    return None


def _nested_keys(text: str, nested: int) -> Iterator[tuple[str, int, int]]:
    """Encoded texts that hold a key, each as a whole: on one line, or wrapped."""
    end = tried = 0
    for m in _ENCODED.finditer(text):
        if m.start() < end:
            continue
        stops = [_REST.match(text, m.end()).end()]
        if m.start() >= tried:
            tried = _wrapped_end(text, m.start())
            stops += [tried] * (tried > stops[0])
        for stop in stops:
            if kind := _kind_inside(text[m.start():stop], nested):
                end = stop
                yield kind, m.start(), stop
                break


def _encoded_keys(text: str, nested: int = NESTED) -> Iterator[tuple[str, int, int]]:
    if nested:
        yield from _nested_keys(text, nested)
    end = 0
    for m in _DER_B64.finditer(text):
        if m.start() >= end and (size := der_key_size(_decode(m[0][:40]))):
            key_end = _encoded_end(text, m.start(), size)
            if key_end and is_der_key(_decode(text[m.start():key_end])):
                end = key_end
                yield "der_key", m.start(), end
    for m in _SSH.finditer(text):
        data = _decode(_LINES.match(text, m.start())[0])
        if is_ssh_key(data):
            yield "ssh_key", m.start(), _encoded_end(text, m.start(), ssh_key_size(data)) or m.end()


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then kind as listed."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _LEAST_VALUE]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += _encoded_keys(text)
    found += [("der_key", *m.span()) for m in _DER_HEX.finditer(text)
              if is_der_key(bytes.fromhex(m[0][:len(m[0]) // 2 * 2]))]
    found += [("jwt", *m.span()) for m in _JWT.finditer(text) if is_jwt(m[0])]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span, overlapping ones as one, replaced by a mark that names its kind."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        spans = [find_secrets(text or "") for text in batch["text"].to_pylist()]
        rows = pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans], _FOUND_TYPE)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], rows], names=["doc_id", "spans"])


def secret_spans(docs: DataFrame) -> DataFrame:
    """doc_id and the spans found in its whole ``text``, for every row.

    A null text has no spans; null and repeated ids are kept; an empty table gives
    no rows; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan, f"doc_id long, {FOUND_SCHEMA}")


def span_report(found: DataFrame) -> DataFrame:
    """Counts, digest and text form of the spans of each document."""
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(written(of(*KINDS[:3])), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def _redact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = [None if text is None else redact(text, find_secrets(text)) for text in batch["text"].to_pylist()]
        place = batch.schema.get_field_index("text")
        yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The same rows with every secret in ``text`` replaced by a mark; a null text stays null."""
    return docs.mapInArrow(_redact, docs.schema)
