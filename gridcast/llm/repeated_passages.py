"""Passages that several documents share, found by seeds that are extended.

Seeds are winnowed anchors: of the short word runs in each window of `min_words` words, the
one with the smallest hash.  Equal windows choose equal anchors, so two documents that share
a passage share its anchors as well.  Only around anchors that other documents have too are
matches extended, word by word to both sides, as far as a window that holds the anchor can
reach; windows in a row that match the same place of the same document are one repeat.

The corpus is cut into chunks.  A chunk sends its distinct keys to the part of the key range
that they belong to and gets an answer for each, so a passage that a third of all documents
share costs one entry per chunk, and documents never meet in pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.interpolated_lm import CHUNK_BYTES, text_chunks
from gridcast.llm.joins import stored_by
from gridcast.llm.words import Words, kept_words, listed, rolling, split_words
from gridcast.session import materialize

MIN_WORDS = 13
ANCHOR_WORDS = 5
#: Chunks whose keys one part takes on average, were there no others.
_PART_CHUNKS = 3
_NO_ID = np.iinfo(np.int64).max


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unpacked(value: bytes, n: int, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(pa.decompress(value, decompressed_size=n * kind.itemsize, codec="zstd"), dtype=kind)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as their steps, whose high bytes are mostly 0, byte by byte."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return _packed(steps.view(np.uint8).reshape(-1, 8).T.copy())


def _unpacked_keys(value: bytes, n: int) -> np.ndarray:
    planes = _unpacked(value, 8 * n, np.dtype(np.uint8)).reshape(8, n)
    return np.cumsum(planes.T.copy().view(np.uint64).reshape(-1), dtype=np.uint64)


def key_parts(keys: np.ndarray, n_parts: int) -> list[tuple[int, slice]]:
    """Which ascending keys belong to each part of the range of all keys; empty parts are left out."""
    bounds = np.array([(i << 64) // n_parts for i in range(1, n_parts)], dtype=np.uint64)
    cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
    return [(i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]


def answered(
    chunks: DataFrame,
    entries: Callable[[dict], tuple[np.ndarray, list[np.ndarray]]],
    answer: Callable[[np.ndarray, list[np.ndarray]], list[np.ndarray]],
    kinds: list[type],
    n_parts: int,
) -> DataFrame:
    """Ask the whole corpus about each chunk's keys: (chunk, answers).

    `entries` gives a chunk's ascending distinct keys and a column of values for each of
    `kinds`; `answer` gets the number of each entry's key and the values of all chunks, and
    returns as many columns of the same kinds.  A chunk's answers are a list of (part,
    columns)."""
    kinds = [np.dtype(k) for k in kinds]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                held = {c: batch.column(c)[row] for c in batch.schema.names}
                keys, values = entries(held)
                for part, at in key_parts(keys, n_parts):
                    packed = [_packed(np.ascontiguousarray(v[at])) for v in values]
                    yield pa.RecordBatch.from_pylist([{"chunk": held["chunk"].as_py(), "part": part, "n": at.stop - at.start, "keys": _packed_keys(keys[at]), "columns": packed}], schema=sent)

    def reply(table: pa.Table) -> pa.Table:
        sizes = table.column("n").to_pylist()
        keys = np.concatenate([_unpacked_keys(k.as_py(), n) for k, n in zip(table.column("keys"), sizes, strict=True)])
        number = np.unique(keys, return_inverse=True)[1]
        del keys
        rows = list(zip(table.column("columns").to_pylist(), sizes, strict=True))
        columns = answer(number, [np.concatenate([_unpacked(c[i], n, kind) for c, n in rows]) for i, kind in enumerate(kinds)])
        ends = np.cumsum([0, *sizes])
        packed = [[_packed(np.ascontiguousarray(c[a:b], dtype=k)) for c, k in zip(columns, kinds, strict=True)] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.table({"chunk": table.column("chunk"), "part": table.column("part"), "columns": pa.array(packed, pa.list_(pa.binary()))})

    sent = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("n", pa.int32()), ("keys", pa.binary()), ("columns", pa.list_(pa.binary()))])
    asked = chunks.mapInArrow(send, "chunk long, part int, n int, keys binary, columns array<binary>")
    replies = asked.groupBy("part").applyInArrow(reply, "chunk long, part int, columns array<binary>")
    return replies.groupBy("chunk").agg(F.collect_list(F.struct("part", "columns")).alias("answers"))


def answer_columns(keys: np.ndarray, answers: pa.Scalar, kinds: list[type], n_parts: int) -> list[np.ndarray]:
    """The answers to a chunk's keys, in the order of the keys."""
    found = {x["part"]: x["columns"] for x in answers.as_py() or []}
    out = [np.zeros(len(keys), dtype=k) for k in kinds]
    for part, at in key_parts(keys, n_parts):
        for column, packed in zip(out, found[part], strict=True):
            column[at] = _unpacked(packed, at.stop - at.start, column.dtype)
    return out


class Windows:
    """All windows of `min_words` words in a chunk: their first word, text, and anchor."""

    def __init__(self, body: pa.Scalar, min_words: int):
        table = pa.ipc.open_stream(body.as_buffer()).read_all().combine_chunks()
        [ids], [texts] = table.column("doc_id").chunks, table.column("text").chunks
        self.doc_ids = ids
        self.order = ids.fill_null(_NO_ID).to_numpy()
        self.words: Words = split_words(texts)
        self.hashes = self.words.hashes(lower=False)
        self.text = self.words.text_of().astype(np.int32)
        self.at = np.flatnonzero(np.arange(len(self.hashes)) + min_words <= self.words.first[1:][self.text])
        self.min_words = min_words

    def anchors(self) -> np.ndarray:
        """The smallest hash of the `ANCHOR_WORDS`-word runs in each window."""
        k = min(ANCHOR_WORDS, self.min_words)
        grams = rolling(self.hashes, k)
        width, done, low = self.min_words - k + 1, 1, grams
        while done < width:  # smallest values of doubling spans
            step = min(done, width - done)
            low = np.minimum(low[: max(0, len(low) - step)], low[step:])
            done += step
        return low[self.at]


def anchor_entries(windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's distinct anchors, each window's anchor among them, and whether several texts
    have it."""
    anchors = windows.anchors()
    order = np.argsort(anchors, kind="stable")
    sorted_anchors, text = anchors[order], windows.text[windows.at][order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = sorted_anchors[1:] != sorted_anchors[:-1]
    inverse = np.empty(len(order), dtype=np.int64)
    inverse[order] = np.cumsum(new) - 1
    heads = np.flatnonzero(new)
    lasts = np.append(heads[1:], len(order))[: len(heads)] - 1
    return sorted_anchors[heads], inverse, (text[heads] < text[lasts]).astype(np.uint8)


def in_several(number: np.ndarray, columns: list[np.ndarray]) -> list[np.ndarray]:
    """Whether an anchor occurs in several texts of one chunk or in several chunks."""
    total = np.bincount(number, weights=1 + columns[0])
    return [(total > 1)[number].astype(np.uint8)]


def first_places(number: np.ndarray, columns: list[np.ndarray]) -> list[np.ndarray]:
    """The smallest id that has each window, and the first place in it, as differences from
    the entry's own."""
    ids, starts = columns
    order = np.lexsort((starts, ids, number))
    first = order[np.append(True, np.diff(number[order]) > 0)] if len(order) else order
    return [ids[first][number] - ids, starts[first][number] - starts]


_PLACE = [np.int64, np.int32]


def matched_windows(held: dict, n_parts: int, min_words: int) -> tuple[Windows, np.ndarray, np.ndarray, np.ndarray]:
    """The windows around shared anchors: (all windows, word they begin with, distinct hashes,
    each window's hash among these)."""
    windows = Windows(held["body"], min_words)
    keys, inverse, _ = anchor_entries(windows)
    [shared] = answer_columns(keys, held["answers"], [np.uint8], n_parts)
    at = windows.at[shared[inverse] > 0]
    hashes, number = np.unique(rolling(windows.hashes, min_words)[at], return_inverse=True)
    return windows, at, hashes, number


def own_places(windows: Windows, at: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id and first place of each distinct window within the chunk."""
    text = windows.text[at]
    ids, starts = windows.order[text], (at - windows.words.first[text]).astype(np.int32)
    order = np.lexsort((starts, ids, number))
    first = order[np.append(True, np.diff(number[order]) > 0)] if len(order) else order
    return ids[first], starts[first]


def without_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (doc_id, n_words, n_removed, text, repeats).

    A repeat is a passage of at least `min_words` words that also stands in a document with a
    smaller id; `repeats` lists (start, n_words, first_id, first_start), counted in words,
    with the smallest such id and the first place there.  All words of repeats are taken out
    of the text, with the space behind them.

    Ids are whole numbers.  Rows with equal ids take nothing from each other, and a null id
    comes after all others.  Null and empty texts have no words and an empty text."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    chunks = stored_by(text_chunks(rows, CHUNK_BYTES), "chunk")
    n_parts = chunks.count() // _PART_CHUNKS + 1

    def seeds(held: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        keys, _, several = anchor_entries(Windows(held["body"], min_words))
        return keys, [several]

    def matches(held: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        windows, at, hashes, number = matched_windows(held, n_parts, min_words)
        return hashes, list(own_places(windows, at, number))

    shared = materialize(answered(chunks, seeds, in_several, [np.uint8], n_parts))
    seeded = chunks.join(shared.hint("shuffle_hash"), "chunk", "left")
    firsts = answered(seeded, matches, first_places, _PLACE, n_parts).withColumnRenamed("answers", "places")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                held = {c: batch.column(c)[row] for c in batch.schema.names}
                windows, at, hashes, number = matched_windows(held, n_parts, min_words)
                yield _without_repeats(windows, at, number, answer_columns(hashes, held["places"], _PLACE, n_parts))

    kind = "doc_id long, n_words long, n_removed long, text string, repeats array<struct<start:long,n_words:long,first_id:long,first_start:long>>"
    return seeded.join(firsts.hint("shuffle_hash"), "chunk", "left").mapInArrow(remove, kind)


def _without_repeats(windows: Windows, at: np.ndarray, number: np.ndarray, places: list[np.ndarray]) -> pa.RecordBatch:
    """The texts of a chunk without the windows that an earlier document has."""
    words, text = windows.words, windows.text[at]
    own_ids, own_starts = own_places(windows, at, number)
    first_id, first_start = (own_ids + places[0])[number], (own_starts + places[1])[number].astype(np.int64)
    later = first_id < windows.order[text]
    at, text, first_id, first_start = at[later], text[later], first_id[later], first_start[later]
    edges = np.zeros(len(windows.hashes) + 1, dtype=np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + windows.min_words, -1)
    keep = np.cumsum(edges[:-1]) == 0
    # windows in a row that match on at the same place of the same document are one repeat
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(text) != 0) | (np.diff(first_id) != 0) | (np.diff(first_start) != 1)
    heads = np.flatnonzero(new)
    lasts = np.append(heads[1:], len(at))[: len(heads)] - 1
    spans = [at[heads] - words.first[text[heads]], at[lasts] - at[heads] + windows.min_words, first_id[heads], first_start[heads]]
    repeats = pa.StructArray.from_arrays([pa.array(s) for s in spans], names=["start", "n_words", "first_id", "first_start"])
    removed = np.concatenate([[0], np.cumsum(~keep)])[words.first]
    return pa.RecordBatch.from_arrays(
        [
            windows.doc_ids,
            pa.array(words.per_text),
            pa.array(np.diff(removed)),
            kept_words(words, keep),
            listed(repeats, np.searchsorted(text[heads], np.arange(len(words.first)))),
        ],
        names=["doc_id", "n_words", "n_removed", "text", "repeats"],
    )
