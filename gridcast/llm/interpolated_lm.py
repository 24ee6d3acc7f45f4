"""A word-pair language model with deleted interpolation, trained and applied in one go.

A word's probability mixes three estimates: how often it follows the word before it, how
often it occurs at all, and a uniform one.  The weights depend on how often the word before
was seen and are learned by expectation-maximisation; for that, each training word is held
out of the counts it is tested on.

The corpus is cut into chunks.  Each chunk sends its distinct words and word pairs, with
their counts, to the group that sums them up, and gets the corpus totals back for just
these.  A frequent pair thus costs one entry per chunk, and no task holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import _mixed, split_words, text_slices
from gridcast.session import materialize

#: Bytes of text in a chunk; a longer text is a chunk of its own.
CHUNK_BYTES = 6 << 20
#: Chunks whose entries one group of words or pairs sums up on average, were there no others.
_GROUP_CHUNKS = 4
_END, _START, _PAIR = np.uint64(1), np.uint64(2), np.uint64(0x9E3779B97F4A7C15)
#: Pairs are told apart by this many bits of their hashes.
_PAIR_BITS = 48
_CODEC = "zstd"
_TEXT_LEVEL = 9


def _squeezed(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values).tobytes(), codec=_CODEC, asbytes=True)


def _restored(value: bytes, n: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(value, decompressed_size=n * np.dtype(kind).itemsize, codec=_CODEC), dtype=kind) if n else np.zeros(0, kind)


def _steps(sorted_entries: np.ndarray) -> bytes:
    """Ascending entries as steps from one to the next.  The steps' lowest bytes are stored
    together, then the next ones, as the high bytes are alike and the low ones are noise."""
    return _squeezed(np.diff(sorted_entries, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T)


def _from_steps(value: bytes, n: int) -> np.ndarray:
    by_byte = _restored(value, 8 * n, np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(by_byte.T).view(np.uint64).ravel(), dtype=np.uint64)


def text_chunks(rows: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows (doc_id, training, text) packed into chunks (chunk, body), compressed."""

    def body(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        import uuid

        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec(_CODEC, _TEXT_LEVEL))) as out:
            out.write_table(pa.Table.from_batches(parts).combine_chunks())  # texts compress better together
        return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().int >> 65], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["chunk", "body"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in text_slices(batches, "text"):
            held.append(part)
            size += part.nbytes
            if size >= chunk_bytes:
                yield body(held)
                held, size = [], 0
        if held:
            yield body(held)

    return rows.mapInArrow(pack, "chunk long, body binary")


class Tokens:
    """The words of a chunk with an end after each text, and its distinct words and pairs."""

    def __init__(self, body: bytes):
        table = pa.ipc.open_stream(body).read_all().combine_chunks()
        [self.ids] = table.column("doc_id").chunks
        self.training = table.column("training").to_numpy(zero_copy_only=False)
        [texts] = table.column("text").chunks
        words = split_words(texts)
        text = words.text_of()
        self.first = words.first + np.arange(len(words.first))
        tokens = np.full(self.first[-1], _END)
        tokens[np.arange(len(text)) + text] = words.hashes()
        before = np.append(_START, tokens[:-1])
        before[self.first[:-1]] = _START
        trained = np.repeat(self.training, np.diff(self.first))
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.word_counts = np.bincount(self.word, weights=trained, minlength=len(self.words)).astype(np.int64)
        # texts start after a word that only counts as context, so it stands among the pairs
        pairs = np.append(_mixed(before * _PAIR + tokens) >> np.uint64(64 - _PAIR_BITS), _START)
        self.pairs, at, self.pair = np.unique(pairs, return_index=True, return_inverse=True)
        del pairs
        self.pair_counts = np.bincount(self.pair[:-1], weights=trained, minlength=len(self.pairs)).astype(np.int64)
        self.start = int(self.pair[-1])
        self.pair_counts[self.start] = self.training.sum()
        real = np.minimum(at, len(tokens) - 1)
        self.pair_word = self.word[real]
        self.pair_context = np.where(before[real] == _START, -1, self.word[np.maximum(real - 1, 0)])

    def groups(self, n: int) -> Iterator[tuple[int, slice, str]]:
        """Consecutive ranges of the sorted entries: n groups of words, then n of pairs."""
        for base, values, kind, bits in ((0, self.words, "word", 64), (n, self.pairs, "pair", _PAIR_BITS)):
            bounds = np.array([(i << bits) // n for i in range(1, n)], dtype=np.uint64)
            cuts = [0, *np.searchsorted(values, bounds).tolist(), len(values)]
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if a < b:
                    yield base + i, slice(a, b), kind


def corpus_totals(chunks: DataFrame, n_groups: int) -> DataFrame:
    """For each chunk and group of its entries, the corpus counts of these entries:
    (chunk, part, totals), and in n_distinct and n_tokens the group's share of the
    vocabulary and of the training tokens."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, body in zip(batch.column("chunk").to_pylist(), batch.column("body"), strict=True):
                tokens = Tokens(body.as_buffer())
                rows = []
                for group, at, kind in tokens.groups(n_groups):
                    keys, counts = (tokens.words, tokens.word_counts) if kind == "word" else (tokens.pairs, tokens.pair_counts)
                    rows.append((chunk, group, at.stop - at.start, _steps(keys[at]), _squeezed(counts[at])))
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["chunk", "part", "n", "entries", "counts"])

    def add(table: pa.Table) -> pa.Table:
        sizes = table.column("n").to_pylist()
        keys = np.concatenate([_from_steps(e, n) for e, n in zip(table.column("entries").to_pylist(), sizes, strict=True)])
        counts = np.concatenate([_restored(c, n, np.int64) for c, n in zip(table.column("counts").to_pylist(), sizes, strict=True)])
        _, inverse = np.unique(keys, return_inverse=True)
        total = np.bincount(inverse, weights=counts).astype(np.int64)
        ends = np.cumsum([0, *sizes])
        answers = [_squeezed(total[inverse[a:b]]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        is_word = table.column("part")[0].as_py() < n_groups
        once = [1] + [0] * (len(sizes) - 1)
        return pa.table(
            {
                "chunk": table.column("chunk"),
                "part": table.column("part"),
                "totals": pa.array(answers, pa.binary()),
                "n_distinct": pa.array([x * is_word * int((total > 0).sum()) for x in once], pa.int64()),
                "n_tokens": pa.array([x * is_word * int(total.sum()) for x in once], pa.int64()),
            }
        )

    sent = chunks.mapInArrow(send, "chunk long, part int, n int, entries binary, counts binary")
    return sent.groupBy("part").applyInArrow(add, "chunk long, part int, totals binary, n_distinct long, n_tokens long")


@dataclass
class Counts:
    """Corpus counts of a chunk's distinct pairs, of their contexts and of its words."""

    pair: np.ndarray
    context: np.ndarray
    word: np.ndarray


def chunk_counts(tokens: Tokens, totals: dict[int, bytes], n_groups: int) -> Counts:
    word, pair = np.zeros(len(tokens.words), dtype=np.int64), np.zeros(len(tokens.pairs), dtype=np.int64)
    for group, at, kind in tokens.groups(n_groups):
        (word if kind == "word" else pair)[at] = _restored(totals[group], at.stop - at.start, np.int64)
    context = np.where(tokens.pair_context < 0, pair[tokens.start], word[tokens.pair_context])
    return Counts(pair, context, word)


def estimates(pair: np.ndarray, context: np.ndarray, word: np.ndarray, n_tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context bucket (by powers of two), relative frequency after the context, and overall."""
    bucket = np.ceil(np.log2(context + 1.0)).astype(np.int64)
    return bucket, pair / np.maximum(context, 1), word / max(n_tokens, 1)


def learn_weights(bucket: np.ndarray, after: np.ndarray, overall: np.ndarray, uniform: float, n: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights (pair, word, uniform) of each bucket by expectation-maximisation."""
    weights = np.full((64, 3), 1 / 3)
    parts = np.stack([after, overall, np.full(len(n), uniform)], axis=1)
    for _ in range(rounds):
        shares = parts * weights[bucket]
        shares *= (n / shares.sum(axis=1))[:, None]
        total = np.stack([np.bincount(bucket, weights=shares[:, i], minlength=64) for i in range(3)], axis=1)
        seen = total.sum(axis=1) > 0
        # a trace of each part stays, so that no text has probability 0
        weights[seen] = (total[seen] + 1e-3) / (total[seen].sum(axis=1, keepdims=True) + 3e-3)
    weights[0] = [0, *(weights[0][1:] / weights[0][1:].sum())]
    return weights


def _level(values: np.ndarray) -> np.ndarray:
    """Probabilities in steps of a sixteenth of a power of two; 1000 for 0."""
    return np.where(values > 0, np.round(-16 * np.log2(np.maximum(values, 1e-18))), 1000).astype(np.int64)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score).

    The model learns from the documents where `training` holds.  Scores are log10
    probabilities of whole texts, ends included; base_score is that of single words with one
    added to each count.  A null text counts as empty and has its end alone; repeated rows
    count as often as they occur."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    chunks = materialize(text_chunks(rows))
    n_groups = chunks.count() // _GROUP_CHUNKS + 1
    totals = materialize(corpus_totals(chunks, n_groups))
    n_distinct, n_tokens = totals.agg(F.coalesce(F.sum("n_distinct"), F.lit(0)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    uniform = 1 / (n_distinct + 1)
    answers = totals.groupBy("chunk").agg(F.collect_list(F.struct("part", "totals")).alias("totals"))
    counted = chunks.join(answers, "chunk")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Tokens, Counts]]:
        for batch in batches:
            for body, found in zip(batch.column("body"), batch.column("totals"), strict=True):
                tokens = Tokens(body.as_buffer())
                yield tokens, chunk_counts(tokens, {x["part"]: x["totals"] for x in found.as_py()}, n_groups)

    def held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, counts in each(batches):
            at = np.flatnonzero(tokens.pair_counts)
            at = at[at != tokens.start]
            bucket, after, overall = estimates(counts.pair[at] - 1, counts.context[at] - 1, counts.word[tokens.pair_word[at]] - 1, n_tokens - 1)
            levels, inverse = np.unique(bucket << 32 | _level(after) << 16 | _level(overall), return_inverse=True)
            n = np.bincount(inverse, weights=tokens.pair_counts[at]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(levels), pa.array(n)], names=["levels", "n"])

    # the levels are a fixed grid, so this table stays small whatever the corpus
    grid = counted.mapInArrow(held_out, "levels long, n long").groupBy("levels").agg(F.sum("n").alias("n")).toPandas()
    levels = grid["levels"].to_numpy(dtype=np.int64)
    after, overall = (np.where(x == 1000, 0.0, 2.0 ** (-x / 16)) for x in ((levels >> 16) & 0xFFFF, levels & 0xFFFF))
    weights = learn_weights(levels >> 32, after, overall, uniform, grid["n"].to_numpy(dtype=float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, counts in each(batches):
            bucket, after, overall = estimates(counts.pair, counts.context, counts.word[tokens.pair_word], n_tokens)
            w = weights[bucket]
            mixed = np.log10(w[:, 0] * after + w[:, 1] * overall + w[:, 2] * uniform)
            single = np.log10((counts.word + 1) / (n_tokens + n_distinct + 1))
            per_text = partial(np.add.reduceat, indices=tokens.first[:-1])
            yield pa.RecordBatch.from_arrays(
                [
                    tokens.ids,
                    pa.array(~tokens.training),
                    pa.array(np.diff(tokens.first)),
                    pa.array(per_text((counts.word > 0)[tokens.word].astype(np.int64))),
                    pa.array(np.full(len(tokens.training), n_tokens)),
                    pa.array(per_text(single[tokens.word])),
                    pa.array(per_text(mixed[tokens.pair[:-1]])),
                ],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return counted.mapInArrow(score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
