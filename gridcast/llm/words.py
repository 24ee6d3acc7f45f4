"""Vectorised word splitting and hashing over Arrow text columns.

Every separator used here is an ASCII character, so texts are processed as UTF-8 bytes:
a word is a run of bytes outside the separator set, its hash a polynomial over the bytes
with 64-bit wrap-around.  Batches are cut into slices of a few megabytes, which bounds the
memory of a task whatever the batch holds; one text is never cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """True for each byte value inside one of the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words end at a space, tab, newline, vertical tab, form feed or carriage return.
SPACED_WORDS = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
PLAIN_WORDS = ~byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_EXACT = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = _EXACT.copy()
_LOWER[65:91] = _EXACT[97:123]
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least `n` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """64-bit hash of each byte span; ASCII case is ignored with `lower`.

    Spans must be sorted and disjoint.  They are taken a few megabytes at a time."""
    table = _LOWER if lower else _EXACT
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
        piece = data[base : ends[j - 1]]
        up, down = _power_tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(table[piece] * up[: len(piece)], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)
        i = j
    return _mixed(out)


@dataclass
class Words:
    """The words of a slice of texts: byte spans, and each text's first word."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)

    def hashes(self, lower: bool = True) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends, lower)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - int(offsets[0])


def split_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Runs of bytes in the set `inside`, never across the end of a text."""
    held = inside[data]
    filled = offsets[:-1] < offsets[1:]
    before, after = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
    before[1:], after[:-1] = held[:-1], held[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(held & ~before)
    ends = np.flatnonzero(held & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def split_words(texts: pa.Array, inside: np.ndarray = SPACED_WORDS) -> Words:
    return split_spans(*text_bytes(texts), inside)


def rolling(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k values from each position on; the last k - 1 positions have none."""
    n = max(0, len(hashes) - k + 1)
    out = np.full(n, k, dtype=np.uint64)
    for i in range(k):
        out = out * np.uint64(_BASE) + hashes[i : i + n]
    return _mixed(out)


def named_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes, in their order."""
    return _mixed(a * np.uint64(_BASE) + b)


def shingles(hashes: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's k-word shingles in order, and each text's first shingle.

    A text of fewer than k words has its whole word sequence as one shingle; a text
    without words has none."""
    n = np.diff(first)
    text = np.repeat(np.arange(len(n)), n)
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    full = rolling(hashes, k)
    rolled[: len(full)] = full
    keep = np.arange(len(hashes)) + k <= first[1:][text]
    for short in range(1, k):
        at = first[:-1][n == short]
        if len(at):
            part = np.full(len(at), short, dtype=np.uint64)
            for i in range(short):
                part = part * np.uint64(_BASE) + hashes[at + i]
            rolled[at] = _mixed(part)
            keep[at] = True
    counts = np.where(n >= k, n - k + 1, np.minimum(n, 1))
    return rolled[keep], np.concatenate([[0], np.cumsum(counts)])


def per_text_sum(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, given each text's first value."""
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def distinct_per_text(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and each text's first one."""
    h = hashes.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        h[a:b].sort()
    new = np.ones(len(h), dtype=bool)
    new[1:] = h[1:] != h[:-1]
    new[first[:-1][first[:-1] < len(h)]] = True
    return h[new], np.concatenate([[0], np.cumsum(new)])[first]


def release_memory() -> None:
    """Give freed memory back to the system.  Python workers serve one task after another, and
    what each leaves in its allocators would add up over the steps of a job."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], text_col: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice stay under `limit` bytes, or are one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text_col))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j
        del batch
        release_memory()


def listed(values: pa.Array, first: np.ndarray) -> pa.Array:
    """One list per text of its part of `values`."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), values)


def kept_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The texts without the words where `keep` is false and the separators behind those."""
    after = np.append(words.starts[1:], len(words.data))
    last = words.first[1:][words.per_text > 0] - 1
    after[last] = words.offsets[1:][words.per_text > 0]
    edges = np.zeros(len(words.data) + 1, dtype=np.int32)
    edges[words.starts[~keep]] += 1
    edges[after[~keep]] -= 1
    held = np.cumsum(edges[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(held)])[words.offsets].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(words.offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(words.data[held])])
