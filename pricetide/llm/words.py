"""Words of whole Arrow string arrays as 64-bit hashes, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer single text is hashed alone.
CHUNK_BYTES = 2 << 20

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)

_BYTES = np.arange(256)
LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes inside words parted by ASCII white space.
SPACED = (_BYTES != 0x20) & ~((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Bytes inside words of digits, lower-case a-z and everything beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)


@dataclass
class Words:
    """Words of consecutive texts: text i has the words first[i]:first[i + 1]."""

    rows: slice
    hashes: np.ndarray
    first: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Finaliser that spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def hashed_words(texts: pa.Array, inside: np.ndarray) -> Iterator[Words]:
    """Lower-case (A-Z only) words of each text as hashes, in chunks of whole texts.

    ``inside`` marks the bytes that belong to words after lower-casing.  Equal
    words have equal hashes in every task; a chunk takes some forty bytes of
    memory for each byte of text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        own = offsets[at:end + 1] - offsets[at]
        yield Words(slice(at, end), *_hashed(LOWERED[data[offsets[at]:offsets[end]]], own, inside))
        at = end


def _hashed(text: np.ndarray, own: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(text):
        return np.empty(0, np.uint64), np.zeros(len(own), np.int64)
    word = inside[text]
    edge = np.zeros(len(text) + 1, bool)
    edge[own] = True
    before = np.concatenate(([False], word[:-1]))
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    first = np.searchsorted(starts, own)
    if not len(starts):
        return np.empty(0, np.uint64), first
    # The sum over a word of byte value times a power of the position in it.
    word_at = np.cumsum(np.bincount(starts, minlength=len(text))) - 1
    place = np.arange(len(text)) - starts[np.maximum(word_at, 0)]
    values = np.where(word, mixed(_BYTE_VALUES[text] + place.astype(np.uint64) * _STEP), _U(0))
    return mixed(np.add.reduceat(values, starts)), first


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words, but not none, make one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * _U(0xD6E8FEB86659FD93) + words[k:k + n]
    return mixed(out)
