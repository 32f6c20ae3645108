"""Secrets in texts: assigned values, access ids and hex strings, and keys confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricetide.llm.arrow import map_texts, read_texts, strings
from pricetide.llm.spans import Span, digest, listed, merged

#: Kinds in the order in which spans with the same start are listed; the last two come from structure.
KINDS = ("assign", "access", "hex", "key", "jwt")

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Armoured blocks, whose line ends may be escaped as in JSON or source code, and single runs of base64 or hex long
#: enough for the shortest public key (32 bytes and a header).
ARMOUR = re.compile(r"-----BEGIN [A-Z0-9 ]{0,40}-----([A-Za-z0-9+/=\s\\]+)-----END [A-Z0-9 ]{0,40}-----")
BREAK = re.compile(r"\\+[nr]?|\s+")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{56,}={0,2}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")


def base_spans(text: str) -> list[Span]:
    """Spans that the patterns alone decide; matches that are too short are dropped, not retried."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def structural_spans(text: str) -> list[Span]:
    """Encoded keys and signed tokens whose decoded bytes have the structure of one."""
    found = [(m.start(), 3, m.end()) for m in ARMOUR.finditer(text) if is_key(decoded(BREAK.sub("", m[1])))]
    found += [(m.start(), 3, m.end()) for m in ENCODED.finditer(text) if is_key(decoded(m[0]))]
    found += [(m.start(), 4, m.end()) for m in SIGNED.finditer(text) if is_token_header(decoded(m[1]))]
    return sorted(found)


def decoded(run: str) -> bytes:
    """Bytes of a hex or (url-safe) base64 run, padded or not; empty when it is neither."""
    try:
        if re.fullmatch(r"(?:[0-9a-f]{2})+|(?:[0-9A-F]{2})+", run):
            return bytes.fromhex(run)
        run = run.rstrip("=").replace("-", "+").replace("_", "/")
        return base64.b64decode(run + "=" * (-len(run) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_key(data: bytes) -> bool:
    """Whether the bytes are a DER structure of nested lengths or a length-prefixed SSH key."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    return _der_key(data) or _ssh_key(data)


def _der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each DER item, or None unless the lengths fill the data exactly."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            octets = size & 0x7F
            if not 1 <= octets <= 4 or at + octets > len(data):
                return None
            size, at = int.from_bytes(data[at:at + octets], "big"), at + octets
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def _der_key(data: bytes) -> bool:
    """One sequence that holds a number or an algorithm with its key bits, every length right."""
    outer = _der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _der_items(outer[0][1])
    if not inner or len(inner) < 2:
        return False
    tags = [tag for tag, _ in inner]
    algorithm = 0x30 in tags and any(tag == 0x06 for tag, _ in _der_items(inner[tags.index(0x30)][1]) or [])
    return tags[:2] == [0x02, 0x02] or tags[:2] == [0x02, 0x04] or algorithm and bool({0x03, 0x04} & {*tags})


def _ssh_key(data: bytes) -> bool:
    """A key-type name followed by fields, each behind its 4-byte length."""
    fields, at = [], 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at:at + 4], "big")
        if at + 4 + size > len(data):
            return False
        fields.append(data[at + 4:at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) >= 2 and fields[0].startswith((b"ssh-", b"ecdsa-", b"sk-"))


def is_token_header(data: bytes) -> bool:
    """Whether the bytes are the JSON header of a signed token, which names its algorithm.

    JSON nested deeper than the parser can follow is no header.
    """
    try:
        header = json.loads(data)
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def scan(text: str) -> tuple[list[Span], list[Span]]:
    """Base spans, and all spans with the structural ones among them."""
    base = base_spans(text)
    return base, sorted(base + structural_spans(text))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every whole text.

    One row per input row: id; the counts ``n_assign``, ``n_access``, ``n_hex``
    of pattern matches and their ``base_sha256``; ``spans``, all spans as
    kind:start:end in code points, end exclusive, sorted by start and joined by
    commas; ``n_structural``, how many of them decoded to a key or a signed
    token.  A null or empty text has none.  Other columns are ignored.
    """

    def run(texts: pa.Array) -> dict[str, pa.Array]:
        found = [scan(t) for t in strings(texts)]
        kinds = [[kind for _, kind, _ in base] for base, _ in found]
        count = lambda k: pa.array([own.count(k) for own in kinds], pa.int64())
        return {"n_assign": count(0), "n_access": count(1), "n_hex": count(2),
                "base_sha256": pa.array([digest(base, KINDS) for base, _ in found]),
                "spans": pa.array([listed(every, KINDS) for _, every in found]),
                "n_structural": pa.array([len(every) - len(base) for base, every in found], pa.int64())}

    outputs = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_structural long"
    return map_texts(docs, [id_col], text_col, outputs, lambda: run)


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "<secret>") -> DataFrame:
    """The rows with every secret in their texts replaced by ``mark``; overlapping secrets by one mark.

    Rows, order of columns and all other columns stay; a null text becomes empty.
    """

    def redacted(text: str) -> str:
        at, parts = 0, []
        for start, end in merged(scan(text)[1]):
            parts += [text[at:start], mark]
            at = end
        return "".join(parts) + text[at:]

    others = [c for c in docs.columns if c != text_col]
    made = map_texts(docs, others, text_col, f"`{text_col}` string",
                     lambda: lambda texts: {text_col: pa.array([redacted(t) for t in strings(texts)], pa.string())})
    return made.select(*[f"`{c}`" for c in docs.columns])


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents."""
    return find_secrets(read_texts(spark, tables_dir))
