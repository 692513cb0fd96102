"""Counting quotient filters over packed keys, as sorted lossless counters.

A key is one or more unsigned columns. Its first column is permuted within its
own number of bits, so that equal key counts fall into equal ranges. The upper
bits of the result, the quotient, are stored in unary, about two bits a key;
the rest of the key, the remainder, is stored in full. Every key can therefore
be read back exactly, and filters over the same range merge like sorted lists.
"""

from __future__ import annotations

import numpy as np

from pelage.llm.words import mix

U = np.uint64
FACTORS = (0x9E3779B97F4A7C15 | 1, 0xBF58476D1CE4E5B9 | 1)


def _folded(tail: np.ndarray) -> np.ndarray:
    """One value from all columns but the first."""
    out = np.zeros(len(tail), U)
    for column in tail.T:
        out = mix(out + column + U(1))
    return out


def permute(keys: np.ndarray, bits: int, inverse: bool = False) -> np.ndarray:
    """``keys``, rows of unsigned columns, with the first column permuted within ``bits`` bits."""
    mask, shift = U((1 << bits) - 1), U((bits + 1) // 2)
    head, tail = keys[:, 0].copy(), _folded(keys[:, 1:])
    if not inverse:
        head = (head + tail) & mask
    for factor in FACTORS[::-1] if inverse else FACTORS:
        if inverse:
            head = (head ^ (head >> shift)) * U(pow(factor, -1, 1 << 64)) & mask
        else:
            head = head * U(factor) & mask
            head ^= head >> shift
    if inverse:
        head = (head - tail) & mask
    return np.column_stack([head, keys[:, 1:]])


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``keys`` in order, and the sum of their counts, each 1 unless given."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    if counts is None and keys.shape[1] == 1:
        values, counts = np.unique(keys[:, 0], return_counts=True)
        return values[:, None], counts
    order = np.lexsort(keys.T[::-1]) if keys.shape[1] > 1 else np.argsort(keys[:, 0], kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
    counts = np.diff(np.append(first, len(keys))) if counts is None else np.add.reduceat(counts[order], first)
    return keys[first], counts


def pack(keys: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A filter of sorted distinct ``keys`` whose first column lies below 2 ** ``bits``."""
    n = len(keys)
    quotient_bits = min(bits, max(1, n.bit_length()))
    width = -(-(bits - quotient_bits) // 8)
    quotient_bits = max(0, bits - 8 * width)
    quotient = (keys[:, 0] >> U(bits - quotient_bits)).astype(np.int64)
    unary = np.zeros(n + (1 << quotient_bits), bool)
    unary[np.arange(n) + quotient] = True
    remainder = keys[:, :1].astype("<u8").view(np.uint8)[:, :width]
    many = counts >= 255
    head = np.array([n, quotient_bits, width, keys.shape[1] - 1, many.sum()], "<i8")
    return b"".join(part.tobytes() for part in (
        head, np.packbits(unary), remainder, keys[:, 1:].astype("<u8"),
        np.where(many, 255, counts).astype(np.uint8), counts[many].astype("<i8")))


def unpack(data: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts that :func:`pack` was given."""
    n, quotient_bits, width, tails, many = map(int, np.frombuffer(data, "<i8", 5))
    sizes = np.cumsum([40, -(-(n + (1 << quotient_bits)) // 8), n * width, 8 * n * tails, n, 8 * many])
    unary, remainder, tail, small, large = (data[a:b] for a, b in zip(sizes, sizes[1:]))
    keys = np.zeros((n, 1 + tails), U)
    low = np.zeros((n, 8), np.uint8)
    low[:, :width] = np.frombuffer(remainder, np.uint8).reshape(n, width)
    quotient = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8))) - np.arange(n)
    rest = U(bits - quotient_bits)
    keys[:, 0] = low.view("<u8")[:, 0] & U((1 << int(rest)) - 1)
    if quotient_bits:
        keys[:, 0] |= quotient.astype(U) << rest
    keys[:, 1:] = np.frombuffer(tail, "<u8").reshape(n, tails)
    counts = np.frombuffer(small, np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(large, "<i8")
    return keys, counts


def merged(filters: list[bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all ``filters`` in order, with their counts added up."""
    parts = [unpack(data, bits) for data in filters]
    return counted(np.concatenate([keys for keys, _ in parts]), np.concatenate([counts for _, counts in parts]))
