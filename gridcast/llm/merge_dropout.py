"""SentencePiece encoding with seeded merge dropout, and its lossless decoding.

A merge-type (BPE) vocabulary segments a text by joining the best-scored pair of adjacent
pieces again and again.  Here a keyed hash of the seed and of the pair's place decides
whether a candidate merge is skipped, so one seed always gives one segmentation, other
seeds give others, and every segmentation decodes to the same text.

Texts are cut at spaces and line ends, which no piece crosses; many short units are segmented
together in NumPy, while a long one, as in text without spaces, has an agenda of its own.  With dropout every occurrence of a unit is segmented for itself.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import _mixed, hash_spans, listed, per_text_sum, text_bytes, text_slices

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
#: Characters outside the vocabulary are numbered after all pieces.
_SHIFT = np.int64(21)
_NONE = np.int64(1 << 40)
_SLOT_BITS = 18
_FREE = np.int64(-1)
_UNIT_BYTES = 1 << 20
#: Bytes of the units that are segmented together, unless one is longer.
_SEGMENT_BYTES = 256 << 10
#: Units of more code points than this are segmented by an agenda.
_LONG_UNIT = 256
_ALL_BITS = (1 << 64) - 1


@dataclass
class Vocabulary:
    """A merge-type vocabulary as arrays: the piece of each code point (-1: none), a hash table
    of mergeable pairs with open addressing, and the pieces' bytes."""

    char_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray
    byte_ids: np.ndarray
    piece_bytes: np.ndarray
    piece_ends: np.ndarray
    _merges: dict[int, tuple[int, int]] | None = None

    @property
    def size(self) -> int:
        return len(self.piece_ends) - 1

    def merges(self) -> dict[int, tuple[int, int]]:
        """The table of merges as a dictionary: pair -> (rank, piece)."""
        if self._merges is None:
            used = np.flatnonzero(self.pairs != _FREE)
            self._merges = dict(zip(self.pairs[used].tolist(), zip(self.ranks[used].tolist(), self.merged[used].tolist(), strict=True), strict=True))
        return self._merges


def _slots(pairs: np.ndarray) -> np.ndarray:
    return ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model of merge type with byte pieces.

    `path` may name the model or a folder that holds ``piece_bpe_32k.model``; it defaults
    to the folder in TOKENIZER_DIR."""
    import sentencepiece

    path = path or os.environ["TOKENIZER_DIR"]
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(path, "piece_bpe_32k.model") if os.path.isdir(path) else path)
    names = [model.id_to_piece(i) for i in range(model.vocab_size())]
    plain = {p: i for i, p in enumerate(names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    by_score = sorted(plain.values(), key=lambda i: -model.get_score(i))
    rank = {i: n for n, i in enumerate(by_score)}
    merges = ((plain[p[:k]] << int(_SHIFT) | plain[p[k:]], i, rank[i]) for p, i in plain.items() for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain)
    char_ids = np.full(0x110000, -1, dtype=np.int32)
    for p, i in plain.items():
        if len(p) == 1:
            char_ids[ord(" " if p == SPACE else p)] = i
    char_ids[ord(SPACE)] = -1
    pairs, merged, ranks = (np.full(1 << _SLOT_BITS, _FREE) for _ in range(3))
    for pair, piece, place in merges:
        slot = int(_slots(np.array([pair]))[0])
        while pairs[slot] != _FREE:
            slot = (slot + 1) % len(pairs)
        pairs[slot], merged[slot], ranks[slot] = pair, piece, place
    held = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() if i in rank else b"" for i, p in enumerate(names)]
    return Vocabulary(
        char_ids,
        pairs,
        merged,
        ranks,
        np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int64),
        np.frombuffer(b"".join(held), dtype=np.uint8),
        np.concatenate([[0], np.cumsum([len(x) for x in held])]),
    )


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated ranges ``start .. start + length``."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def find_pairs(vocab: Vocabulary, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each pair in the table of merges, and whether it is there."""
    slots = _slots(pairs)
    held = vocab.pairs[slots]
    found = held == pairs
    left = np.flatnonzero(~found & (held != _FREE))
    while len(left):
        slots[left] = (slots[left] + 1) % len(vocab.pairs)
        held = vocab.pairs[slots[left]]
        found[left] = held == pairs[left]
        left = left[(held != pairs[left]) & (held != _FREE)]
    return slots, found


def _mixed_number(x: int) -> int:
    """`_mixed` of one number."""
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & _ALL_BITS
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB & _ALL_BITS
    return x ^ (x >> 31)


def segment_by_agenda(vocab: Vocabulary, symbols: list[int], key: int, limit: int) -> list[int]:
    """The pieces of one unit: of all candidate merges on the agenda, the best-scored and leftmost
    is taken, and the pairs it forms with its neighbours are added.

    A candidate whose keyed hash is below `limit` is skipped.  The work grows with n log n."""
    merges, symbols, n = vocab.merges(), list(symbols), len(symbols)
    before, after = list(range(-1, n)), list(range(1, n + 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def offer(left: int, right: int) -> None:
        found = merges.get(symbols[left] << int(_SHIFT) | symbols[right])
        if found is None:
            return
        end = after[right]
        if limit and _mixed_number(key ^ _mixed_number((left << 42 | right << 21 | end) + 1 & _ALL_BITS)) < limit:
            return
        heapq.heappush(agenda, (found[0], left, right, end, found[1]))

    for i in range(n - 1):
        offer(i, i + 1)
    while agenda:
        _, left, right, end, piece = heapq.heappop(agenda)
        if symbols[left] < 0 or after[left] != right or after[right] != end:
            continue  # one of the two has been merged meanwhile
        symbols[left], symbols[right], after[left] = piece, -1, end
        before[end] = left
        if before[left] >= 0:
            offer(before[left], left)
        if end < n:
            offer(left, end)
    return [s for s in symbols if s >= 0]


def segment(vocab: Vocabulary, points: np.ndarray, first: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of units of code points, and each unit's first piece.

    Long units go through `segment_by_agenda`; in every round each other unit joins its best pairs that the keyed hash does not skip; pairs
    of equal score are joined from the left."""
    symbols = vocab.char_ids[points].astype(np.int64)
    symbols = np.where(symbols < 0, vocab.size + points, symbols)
    units = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.arange(len(points))
    limit = np.uint64(min(dropout * 2.0**64, 2.0**64 - 2048))
    done: list[tuple[np.ndarray, np.ndarray]] = []
    long = np.diff(first) > _LONG_UNIT
    for unit in np.flatnonzero(long):
        pieces = segment_by_agenda(vocab, symbols[first[unit] : first[unit + 1]].tolist(), int(keys[unit]), int(limit) if dropout > 0 else 0)
        done.append((np.full(len(pieces), unit), np.array(pieces, dtype=np.int64)))
    if long.any():
        short = ~long[units]
        symbols, units, starts = symbols[short], units[short], starts[short]
    while len(symbols):
        ranks = np.full(len(symbols), _NONE)
        at, joins = find_pairs(vocab, symbols[:-1] << _SHIFT | symbols[1:])
        can = np.flatnonzero(joins & (units[:-1] == units[1:]))
        if dropout > 0 and len(can):
            ends = np.append(starts, len(points))[can + 2]
            ends = np.where(np.append(units, -1)[can + 2] == units[can], ends, first[units[can] + 1])
            base = first[units[can]]
            place = ((starts[can] - base) << 42 | (starts[can + 1] - base) << 21 | (ends - base)).astype(np.uint64)
            can = can[_mixed(keys[units[can]] ^ _mixed(place + np.uint64(1))) >= limit]
        ranks[can] = vocab.ranks[at[can]]
        heads = np.flatnonzero(np.append(True, units[1:] != units[:-1]))
        best = np.repeat(np.minimum.reduceat(ranks, heads), np.diff(np.append(heads, len(units))))
        over = best == _NONE
        join = (ranks == best) & ~over
        # of overlapping pairs, every second one from the left is joined
        spots = np.flatnonzero(join)
        run = np.flatnonzero(np.append(True, spots[1:] != spots[:-1] + 1)) if len(spots) else spots
        order = np.arange(len(spots)) - np.repeat(run, np.diff(np.append(run, len(spots))))
        spots = spots[order % 2 == 0]
        symbols[spots] = vocab.merged[at[spots]]
        stay = ~over
        stay[spots + 1] = False
        done.append((units[over], symbols[over]))
        symbols, units, starts = symbols[stay], units[stay], starts[stay]
    if not done:
        return np.zeros(0, dtype=np.int64), np.zeros(len(first), dtype=np.int64)
    units, symbols = (np.concatenate(c) for c in zip(*done, strict=True))
    order = np.argsort(units, kind="stable")
    units, symbols = units[order], symbols[order]
    # characters outside the vocabulary become the pieces of their bytes
    odd = np.flatnonzero(symbols >= vocab.size)
    if len(odd):
        raw = [chr(c).encode() for c in (symbols[odd] - vocab.size).tolist()]
        sizes = np.ones(len(symbols), dtype=np.int64)
        sizes[odd] = [len(x) for x in raw]
        units, spread = np.repeat(units, sizes), np.repeat(symbols, sizes)
        spread[_ranges((np.cumsum(sizes) - sizes)[odd], sizes[odd])] = vocab.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        symbols = spread
    return symbols, np.searchsorted(units, np.arange(len(first)))


def encode(vocab: Vocabulary, texts: pa.Array, dropout: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, and each text's first piece.

    The seed, the text and the place in it decide how a word is cut, so its occurrences vary
    within a text as well."""
    texts = pc.fill_null(texts, "")
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    data, offsets = text_bytes(spaced)
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)
    cut = np.zeros(len(data) + 1, dtype=bool)
    space, line = data == 0x20, data == 0x0A
    cut[1:-1] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    cut[offsets] = True
    bounds = np.flatnonzero(cut)
    starts, ends = bounds[:-1], bounds[1:]
    first = np.searchsorted(starts, offsets)
    hashes = hash_spans(data, starts, ends, lower=False)
    if dropout > 0:
        per_text = np.diff(first)
        text_keys = _mixed(per_text_sum(hashes.view(np.int64), first).view(np.uint64) ^ _mixed(np.array([seed + 1], dtype=np.uint64)))
        place = (np.arange(len(starts)) - np.repeat(first[:-1], per_text)).astype(np.uint64)
        keys = _mixed(hashes ^ _mixed(np.repeat(text_keys, per_text) + place))
        sample = inverse = np.arange(len(keys))
    else:
        keys, sample, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    begins, sizes = starts[sample], (ends - starts)[sample]
    total = np.concatenate([[0], np.cumsum(sizes)])
    parts, counts, i = [], [], 0
    while i < len(keys):
        j = max(i + 1, int(np.searchsorted(total, total[i] + _SEGMENT_BYTES, "right")) - 1)
        chosen = data[_ranges(begins[i:j], sizes[i:j])]
        points = np.frombuffer(chosen.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        heads = np.concatenate([[0], np.cumsum((chosen & 0xC0) != 0x80)])[total[i : j + 1] - total[i]]
        part, part_first = segment(vocab, points, heads, keys[i:j], dropout)
        parts.append(part)
        counts.append(np.diff(part_first))
        i = j
    pieces, piece_first = np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    lengths = np.diff(piece_first)[inverse]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return pieces[_ranges(piece_first[:-1][inverse], lengths)], ends[first]


def decode(vocab: Vocabulary, pieces: np.ndarray, first: np.ndarray) -> pa.Array:
    """The texts of piece ids, without the space that encoding puts before each."""
    sizes = np.diff(vocab.piece_ends)[pieces]
    data = vocab.piece_bytes[_ranges(vocab.piece_ends[:-1][pieces], sizes)]
    ends = np.concatenate([[0], np.cumsum(sizes)])[first]
    keep = np.ones(len(data), dtype=bool)
    keep[ends[:-1][ends[:-1] < ends[1:]]] = False
    offsets = np.concatenate([[0], np.cumsum(keep)])[ends].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])])


def encode_documents(
    docs: DataFrame, vocab: Vocabulary | None = None, dropout: float = 0.1, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: (doc_id, n_pieces, pieces, lossless).

    lossless says that decoding the pieces gave the text back.  A null or empty text has no
    pieces; repeated rows give repeated, equal rows."""
    vocab = vocab or load_vocabulary()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", _UNIT_BYTES):
            texts = pc.fill_null(part.column("text"), "")
            pieces, first = encode(vocab, texts, dropout, seed)
            same = pc.equal(decode(vocab, pieces, first), texts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(first)), listed(pa.array(pieces.astype(np.int32)), first), same],
                names=["doc_id", "n_pieces", "pieces", "lossless"],
            )

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_pieces long, pieces array<int>, lossless boolean")
