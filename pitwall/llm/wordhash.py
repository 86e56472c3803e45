"""Words of many texts at once, found and hashed with numpy over an Arrow string column.

Texts stay UTF-8 bytes.  A word is a maximal run of bytes that a 256-entry
table marks, so any word definition made of ASCII classes (plus "every
non-ASCII character") works.  A word's 64-bit hash is a polynomial over its
bytes with A-Z lower-cased, taken from prefix sums, so the cost per byte does
not depend on word length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: ``[^\x20\x09-\x0D]``: everything but ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: ``[0-9A-Za-z]`` and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


class Texts(NamedTuple):
    """Neighbouring texts of a column: ``data[bounds[i]:bounds[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """``hashes`` and byte ``starts``/``ends`` of all words; text i has words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = 1 << 20) -> Iterator[Texts]:
    """The texts of a column in blocks of about ``block_bytes``; a longer text is a block of its own.

    A null text has no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 20), base, dtype=np.uint64)
        known[0] = 1
        known = _powers[base] = np.cumprod(known, dtype=np.uint64)
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(LOWER.astype(np.uint64) + np.uint64(0x51ED270B))


def find_words(texts: Texts, inside: np.ndarray, sides: np.ndarray | None = None) -> Words:
    """All words of a block; ``inside`` marks the bytes that belong to words.

    With ``sides``, a word also ends between two bytes of which one has side 1 and the other side 2.
    """
    data, bounds = texts.data, texts.bounds
    size = len(data)
    mask = np.zeros(size + 1, dtype=bool)
    mask[:size] = inside[data]
    before = np.empty(size + 1, dtype=bool)
    before[0] = False
    before[1:] = mask[:-1]
    cut = bounds[1:-1]  # a word never runs into the next text
    begins = mask & ~before
    begins[cut] = mask[cut]
    stops = before & ~mask
    stops[cut] = before[cut]
    if sides is not None and size:
        side = sides[data]
        edge = side[1:] * side[:-1] == 2
        begins[1:size] |= edge
        stops[1:size] |= edge
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers_of(_BASE, size)[:size], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers_of(_INVERSE, size + 1)[starts]
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, bounds))


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words, but not none, has its whole word sequence as its only shingle.
    """
    step = np.uint64(0xD1342543DE82EF95)
    hashes = words.hashes
    count = max(0, len(hashes) - width + 1)
    rolled = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        rolled = rolled * step + hashes[i:i + count]
    rolled = mix(rolled)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= width:
            own = np.sort(rolled[a:b - width + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            whole = np.full(1, b - a, dtype=np.uint64)
            for i in range(a, b):
                whole = whole * step + hashes[i]
            yield mix(whole)
        else:
            yield np.zeros(0, dtype=np.uint64)
