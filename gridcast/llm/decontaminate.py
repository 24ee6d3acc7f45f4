"""Benchmark decontamination with SimHash windows.

Each benchmark item is cut into windows of a length that any passage similar enough to
the item must hold unchanged at least once.  Windows of the same lengths slide over every
document.  Fingerprints within `RADIUS` bits agree in at least one of ``RADIUS + 1``
blocks, so an equality join on blocks finds them all; each candidate passage is then
cut from its document, as long as its item needs, and compared by weighted shingle
similarity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.joins import join_small
from gridcast.llm.words import PLAIN_WORDS, listed, split_words, text_slices
from gridcast.session import materialize

RADIUS = 2
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Bits of each of the three blocks of a fingerprint.
_BLOCKS = ((0, 21), (21, 21), (42, 22))
#: Window lengths: powers of two and the values halfway between them.
WINDOW_WORDS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192)

_BLOCK_WORDS = 4096

#: Words of the passages that are sent on at once, unless one is longer.
_PASSAGE_WORDS = 1 << 20


def window_length(n_words: int, min_similarity: float = MIN_SIMILARITY) -> int:
    """The longest listed window that a passage of the given similarity to an item of
    `n_words` words must share with it, wherever the differences lie.

    A changed word spoils up to `SHINGLE_WORDS` shingles on both sides; words missing at
    an end spoil one shingle each."""
    spoilt = (n_words - SHINGLE_WORDS + 1) * (1 - min_similarity) / (1 + min_similarity)
    changes = max(0, int(spoilt / SHINGLE_WORDS))
    run = min(n_words * min_similarity, (n_words - changes) / (changes + 1))
    return max(w for w in WINDOW_WORDS if w <= max(1, run))


def window_prints(hashes: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the 64-bit SimHash of the words from each position on: a bit is set
    where it is set in more than half of the words' hashes."""
    out = {w: np.zeros(max(0, len(hashes) - w + 1), dtype=np.uint64) for w in sorted(lengths)}
    for i in range(0, len(hashes), _BLOCK_WORDS):  # so that a block's counts stay in the CPU's cache
        part = hashes[i : i + _BLOCK_WORDS + max(lengths) - 1]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).reshape(-1)
        sums = {1: bits}

        def total(w: int, sums: dict[int, np.ndarray] = sums) -> np.ndarray:
            if w not in sums:
                a = 1 << ((w - 1).bit_length() - 1)
                first, second = total(a), total(w - a)
                n = max(0, len(sums[1]) - 64 * (w - 1))
                sums[w] = first[:n] + second[64 * a : 64 * a + n]
            return sums[w]

        for w, prints in out.items():
            found = np.packbits(total(w) > w // 2).view(np.uint64)[:_BLOCK_WORDS]
            prints[i : i + len(found)] = found
    yield from out.items()


def _block(prints: np.ndarray, i: int) -> np.ndarray:
    start, width = _BLOCKS[i]
    return (prints >> np.uint64(start)) & np.uint64((1 << width) - 1)


def item_windows(items: DataFrame, id_col: str, text_col: str, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per window of each item: (item_id, item_words, n_words, window, at, print).

    Only the first window of an item has the hashes of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"), PLAIN_WORDS)
            hashes, rows = words.hashes(), []
            for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                if a < b:
                    [(w, prints)] = window_prints(hashes[a:b], [window_length(b - a, min_similarity)])
                    found = prints.view(np.int64).tolist()
                    item = hashes[a:b].view(np.int64).tolist()
                    rows += [(part.column("item_id")[i].as_py(), None if at else item, b - a, w, at, p) for at, p in enumerate(found)]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], part.column("item_id").type), pa.array(columns[1], pa.list_(pa.int64())), *(pa.array(c, pa.int32()) for c in columns[2:5]), pa.array(columns[5], pa.int64())],
                names=["item_id", "item_words", "n_words", "window", "at", "print"],
            )

    rows = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"item_id {rows.schema['item_id'].dataType.simpleString()}, item_words array<long>, n_words int, window int, at int, print long")


def block_filter(windows: DataFrame) -> dict[int, list[np.ndarray]]:
    """For each window length, tables of the block values that occur.  Their size depends on
    the width of the blocks alone; they let documents skip windows that can join nothing."""
    spots = [F.shiftrightunsigned("print", start).bitwiseAND((1 << width) - 1) for start, width in _BLOCKS]
    values = windows.select("window", F.posexplode(F.array(*spots)).alias("block", "value")).distinct()
    out: dict[int, list[np.ndarray]] = {}
    for window, block, value in values.toLocalIterator():
        tables = out.setdefault(window, [np.zeros(1 << width, dtype=bool) for _, width in _BLOCKS])
        tables[block][value] = True
    return out


def document_windows(docs: DataFrame, filters: dict[int, list[np.ndarray]]) -> DataFrame:
    """Windows of documents (text_key, text) that agree with some item in a block:
    (text_key, doc_at, window, print)."""
    packed = {w: [np.packbits(t) for t in tables] for w, tables in filters.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"), PLAIN_WORDS)
            hashes, text = words.hashes(), words.text_of()
            for w, prints in window_prints(hashes, list(packed)):
                hit = np.zeros(len(prints), dtype=bool)
                for i, table in enumerate(packed[w]):
                    spot = _block(prints, i)
                    hit |= (table[spot >> np.uint64(3)] << (spot & np.uint64(7)).astype(np.uint8)) & 0x80 > 0
                at = np.flatnonzero(hit)
                at = at[text[at] == text[at + w - 1]]
                own = text[at]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("text_key").take(pa.array(own)),
                        pa.array((at - words.first[own]).astype(np.int32)),
                        pa.array(np.full(len(at), w, dtype=np.int32)),
                        pa.array(prints[at].view(np.int64)),
                    ],
                    names=["text_key", "doc_at", "window", "print"],
                )

    return docs.select("text_key", "text").mapInArrow(run, "text_key long, doc_at int, window int, print long")


def candidate_passages(docs: DataFrame, spots: DataFrame, min_similarity: float) -> DataFrame:
    """The words of documents (doc_id, text_key, text) around each spot (text_key, item_id,
    item_start, n_words): (doc_id, text_key, item_id, low, passage).

    A passage that is similar enough to its item has at most ``n_words / min_similarity``
    words, so that many more are taken on both sides."""
    per_text = spots.groupBy("text_key").agg(F.collect_list(F.struct("item_id", "item_start", "n_words")).alias("spots"))
    rows = join_small(docs, per_text, "text_key", "inner").select("doc_id", "text_key", "text", "spots")
    kinds = {"doc_id": docs.schema["doc_id"].dataType.simpleString(), "item_id": spots.schema["item_id"].dataType.simpleString()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"), PLAIN_WORDS)
            hashes = words.hashes().view(np.int64)
            own, spot = part.column("spots").value_parent_indices(), part.column("spots").flatten()
            text = own.to_numpy()
            start, size = (spot.field(c).to_numpy().astype(np.int64) for c in ("item_start", "n_words"))
            slack = (size * (1 / min_similarity - 1)).astype(np.int64) + 1
            low = np.maximum(start - slack, 0)
            lengths = np.minimum(start + size + slack, words.per_text[text]) - low
            ends = np.concatenate([[0], np.cumsum(lengths)])
            i = 0
            while i < len(text):
                j = max(i + 1, int(np.searchsorted(ends, ends[i] + _PASSAGE_WORDS, "right")) - 1)
                first = ends[i : j + 1] - ends[i]
                at = np.arange(first[-1]) + np.repeat((words.first[text] + low)[i:j] - first[:-1], lengths[i:j])
                rows = own[i:j]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(rows),
                        part.column("text_key").take(rows),
                        spot.field("item_id")[i:j],
                        pa.array(low[i:j].astype(np.int32)),
                        listed(pa.array(hashes[at]), first),
                    ],
                    names=["doc_id", "text_key", "item_id", "low", "passage"],
                )
                i = j

    return rows.mapInArrow(run, f"doc_id {kinds['doc_id']}, text_key long, item_id {kinds['item_id']}, low int, passage array<long>")


def passage_similarity(region: list[int], item: list[int]) -> tuple[float, int, int]:
    """(similarity, start, words) of the passage of `region` that is closest to the item:
    shared over all shingles, each weighed by its occurrences.

    The passage begins and ends with a shingle that the item has too; first the best end is
    sought, then the best beginning for it."""
    k = min(SHINGLE_WORDS, len(item))
    theirs = Counter(tuple(item[i : i + k]) for i in range(len(item) - k + 1))
    ours = [tuple(region[i : i + k]) for i in range(len(region) - k + 1)]
    shared = [i for i, s in enumerate(ours) if s in theirs]
    if not shared:
        return 0.0, 0, 0

    def furthest(spots: list[int]) -> tuple[float, int]:
        mine, common, best = Counter(), 0, (0.0, spots[0])
        for i in spots:
            mine[ours[i]] += 1
            common += mine[ours[i]] <= theirs[ours[i]]
            similarity = common / (theirs.total() + abs(i - spots[0]) + 1 - common)
            if similarity > best[0]:
                best = similarity, i
        return best

    _, last = furthest(shared)
    similarity, first = furthest([i for i in reversed(shared) if i <= last])
    return similarity, first, last - first + k


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """One row per document and benchmark item that it holds: (doc_id, text_key, item_id,
    similarity, start_word, n_words), for the most similar passage.

    Items and documents without words match nothing; equal documents each get their rows,
    equal rows one.  text_key is ``xxhash64`` of the text."""
    windows = materialize(item_windows(items, item_id_col, item_text_col, min_similarity))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    found = document_windows(rows, block_filter(windows))

    def blocks(print_col: str) -> F.Column:
        return F.posexplode(F.array(*(F.shiftrightunsigned(print_col, start).bitwiseAND((1 << width) - 1) for start, width in _BLOCKS))).alias("block", "value")

    theirs = windows.select("item_id", "n_words", "window", "at", F.col("print").alias("item_print"), blocks("print"))
    ours = found.select("*", blocks("print"))
    near = join_small(ours, theirs, ["window", "block", "value"], "inner").where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    # windows of one passage point at the same place of the item and need one comparison
    spots = near.select("text_key", "item_id", (F.col("doc_at") - F.col("at")).alias("item_start"), "n_words").distinct()
    texts = windows.where("at = 0").select("item_id", "item_words").distinct()
    pairs = join_small(candidate_passages(rows, spots, min_similarity), texts, "item_id", "inner")
    kinds = {c: pairs.schema[c].dataType.simpleString() for c in ("doc_id", "item_id")}

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checked = []
            for low, passage, item in zip(*(batch.column(c).to_pylist() for c in ("low", "passage", "item_words")), strict=True):
                similarity, start, n = passage_similarity(passage, item)
                checked.append((similarity, low + start, n))
            columns = list(zip(*checked, strict=True)) or [[]] * 3
            kept = [batch.column(c) for c in ("doc_id", "text_key", "item_id")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(columns[0], pa.float64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())],
                names=["doc_id", "text_key", "item_id", "similarity", "start_word", "n_words"],
            )

    checked = pairs.mapInArrow(verify, f"doc_id {kinds['doc_id']}, text_key long, item_id {kinds['item_id']}, similarity double, start_word int, n_words int")
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("back"), "n_words")).alias("best")
    leaks = checked.where(F.col("similarity") >= min_similarity).groupBy("doc_id", "text_key", "item_id").agg(best)
    return leaks.select("doc_id", "text_key", "item_id", "best.similarity", (-F.col("best.back")).alias("start_word"), "best.n_words")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark item, with all of their columns."""
    leaks = benchmark_leaks(docs, items, id_col, text_col, **options).select(F.col("text_key").alias("_leak_key")).distinct()
    return join_small(docs, leaks, F.xxhash64(text_col) == F.col("_leak_key"), "left_anti")
