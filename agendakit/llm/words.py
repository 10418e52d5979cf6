"""Words, lines of bytes and their hashes for whole Arrow batches of texts at once.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  Every step works on the UTF-8 bytes of many texts together, so no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_SQL = r"[\x20\x09-\x0D]+"
SLICE_BYTES = 4 << 20
BLOCK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_INVERSE = np.uint64(pow(int(_ODD), -1, 2**64))
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[int(base)] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (with the total at the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[at[0]:at[-1]], at - at[0]


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows into slices of about ``most`` text bytes.

    A text longer than that is a slice of its own, so memory follows the longest text.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for a, b in zip(edges[:-1], edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _blocks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut bytes before a space into blocks of about ``BLOCK_BYTES``, so that no word is cut."""
    begin = 0
    while begin < len(data):
        end = begin + BLOCK_BYTES
        while end < len(data):
            spaces = _SPACE[data[end:end + BLOCK_BYTES]]
            if spaces.any():
                end += int(spaces.argmax())
                break
            end += BLOCK_BYTES
        end = min(end, len(data))
        yield begin, end
        begin = end


def word_hashes(data: np.ndarray, at: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words begin (with the total).

    ``fold`` lower-cases A to Z.  Bytes are hashed in blocks, so memory follows the words.
    """
    hashes, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, high in _blocks(data):
        block = data[low:high]
        space = _SPACE[block]
        edge = np.zeros(len(block) + 1, bool)
        edge[at[np.searchsorted(at, low):np.searchsorted(at, high, "right")] - low] = True
        begin = np.flatnonzero(~space & (np.concatenate(([True], space[:-1])) | edge[:-1]))
        end = np.flatnonzero(~space & (np.concatenate((space[1:], [True])) | edge[1:])) + 1
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((_FOLDED if fold else _BYTE)[block] * _power(_ODD, len(block)), out=total[1:])
        value = (total[end] - total[begin]) * _power(_INVERSE, len(block))[begin]
        hashes.append(mix(value + (end - begin).astype(np.uint64)))
        begins.append(begin + low)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), at)


def window_hashes(words: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``n`` words in each text, and where each text's runs begin.

    A text with fewer words, but at least one, has one run: all its words.
    """
    counts = np.diff(at)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(runs)))
    where = np.repeat(at[:-1] - begin[:-1], runs) + np.arange(begin[-1])
    length = np.repeat(np.minimum(counts, n), runs)
    out = length.astype(np.uint64)
    for k in range(n):
        inside = k < length
        value = words[np.minimum(where + k, max(len(words) - 1, 0))] if len(words) else out
        out = np.where(inside, (out * _ODD) ^ (value + np.uint64(k)), out)
        out ^= out >> np.uint64(29)
    return mix(out), begin
