"""Words of whole texts as 64-bit hashes, computed a batch at a time.

A word is a maximal run of bytes other than space and the controls 9 to 13.
Words are hashed straight from the Arrow buffer with running polynomial sums,
so no Python object is made for a word.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U = np.uint64
#: Bytes hashed with one table of powers; longer words take a digest instead.
SPAN = 1 << 15
BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def _powers(base: int) -> np.ndarray:
    out = np.full(SPAN, U(base))
    out[0] = 1
    return np.multiply.accumulate(out)


POWER = _powers(BASE)
INVERSE = _powers(pow(BASE, -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Space and ASCII punctuation, for comparing edited texts.
PUNCTUATION = SPACE.copy()
PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
CODE = mix(np.arange(1, 257, dtype=U))
LOWER = CODE.copy()
LOWER[65:91] = CODE[97:123]


@dataclass
class Words:
    """Words of a batch of texts, in order.

    ``hashes``: one value a word; ``first``: index of each text's first word,
    with the total at the end; ``starts`` and ``ends``: byte places in ``data``.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins; a null text is empty."""
    values = texts.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    buffers = values.buffers()
    places = np.frombuffer(buffers[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)[places[0]:places[-1]]
    return data, places - places[0]


def words_of(texts: pa.Array, lower: bool, blank: np.ndarray = SPACE, characters: bool = False) -> Words:
    """Split and hash the words of ``texts``; with ``lower``, A to Z count as a to z.

    ``blank`` marks the byte values that separate words. With ``characters``,
    each character from U+3000 on is a word, since scripts there set no spaces.
    """
    data, places = text_bytes(texts)
    edge = np.zeros(len(data) + 1, bool)
    edge[places] = True
    if characters:
        leads = np.flatnonzero(data >= 0xE3)
        edge[leads] = True
        edge[leads + 3 + (data[leads] >= 0xF0)] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = np.frombuffer(data.tobytes().translate((~blank).tobytes()), bool)
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    first = np.searchsorted(starts, places)
    return Words(_hashes(data, starts, ends, LOWER if lower else CODE, lower), first, starts, ends, data)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, code: np.ndarray, lower: bool) -> np.ndarray:
    out = np.empty(len(starts), U)
    sums = np.zeros(SPAN + 1, U)
    lo = 0
    while lo < len(starts):
        base = starts[lo]
        hi = int(np.searchsorted(ends, base + SPAN, "right"))
        if hi == lo:
            word = data[base:ends[lo]].tobytes()
            out[lo] = int.from_bytes(hashlib.blake2b(word.lower() if lower else word, digest_size=8).digest(), "little")
            lo += 1
            continue
        size = ends[hi - 1] - base
        np.cumsum(code[data[base:base + size]] * POWER[:size], out=sums[1:size + 1])
        begin = starts[lo:hi] - base
        out[lo:hi] = (sums[ends[lo:hi] - base] - sums[begin]) * INVERSE[begin]
        lo = hi
    return mix(out)


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` neighbouring words; texts are not told apart."""
    count = max(0, len(hashes) - length + 1)
    out = np.full(count, U(length))
    for k in range(length):
        out = out * U(BASE) + hashes[k:k + count]
    return mix(out)
