"""Periodic runs of words, such as a sentence that a text repeats over and over.

A run is a stretch that repeats its first words again and again and that no neighbouring
word continues.  For each power of two, every factor (stretch of that many words) has a
name, made of the names of its halves: the dictionary of basic factors.  Where a factor
stands again soon after, the distance is a proposed period, and places in a row with equal
distances are one run.  Factors that occur once in their text cannot take part in any longer
factor that occurs twice, so few places are left after the first dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import kept_words, listed, named_pairs, split_words, text_slices

MIN_WORDS = 24
MIN_REPEATS = 3


def word_runs(hashes: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """All runs in texts of word hashes as rows (start, length, period), by start and period.

    A run has at least `min_words` words and `min_repeats` (3 or more) periods; its period is
    the smallest it has.  Starts count from the first word of all texts."""
    if min_repeats < 3:
        raise ValueError("runs of fewer than three periods are not proposed at every length")
    text_end = np.repeat(first[1:], np.diff(first))
    names, size = hashes.copy(), 1
    places = np.arange(len(hashes))
    # with factors of up to two thirds of the shortest run, each run holds one twice
    smallest = 1 << max(0, (2 * min_words // 3).bit_length() - 1)
    found = [np.zeros((0, 3), dtype=np.int64)]
    while True:
        if size >= smallest:
            order = places[np.argsort(names[places], kind="stable")]
            here, after = order[:-1], order[1:]
            again = (names[here] == names[after]) & (text_end[here] == text_end[after])
            here, after = here[again], after[again]
            step = after - here
            # longer periods are left to longer factors, shorter ones were found before
            near = (step <= size) & ((step > size // 2) | (size == smallest))
            found.append(_joined(here[near], step[near], size))
            places = np.union1d(here, after)
        alive = np.zeros(len(names) + 1, dtype=bool)
        alive[places] = True
        places = places[places + 2 * size <= text_end[places]]
        places = places[alive[places + size]]
        if not len(places):
            break
        names[places] = named_pairs(names[places], names[places + size])
        size *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(here: np.ndarray, step: np.ndarray, size: int) -> np.ndarray:
    """Places in a row that repeat after equal steps as stretches (start, length, period)."""
    order = np.argsort(here)
    here, step = here[order], step[order]
    new = np.ones(len(here), dtype=bool)
    new[1:] = (here[1:] != here[:-1] + 1) | (step[1:] != step[:-1])
    starts = np.flatnonzero(new)
    lasts = np.append(starts[1:], len(here))[: len(starts)] - 1
    return np.stack([here[starts], here[lasts] - here[starts] + step[starts] + size, step[starts]], axis=1)


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: (doc_id, n_words, runs, text).

    `runs` lists (start, length, period) in words, by start and period.  In `text`, each run
    is cut down to its first period: a word goes, with the space after it, if any run holds
    it after that run's first period.  Null and empty texts have no runs and an empty text;
    repeated rows give repeated, equal rows."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"))
            runs = word_runs(words.hashes(lower=False), words.first, min_words, min_repeats)
            start, length, period = runs.T
            edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, start + length, -1)
            text = np.searchsorted(words.first, start, "right") - 1
            fields = [pa.array(c) for c in (start - words.first[text], length, period)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(words.per_text),
                    listed(pa.StructArray.from_arrays(fields, names=["start", "length", "period"]), np.searchsorted(text, np.arange(part.num_rows + 1))),
                    kept_words(words, np.cumsum(edges[:-1]) == 0),
                ],
                names=["doc_id", "n_words", "runs", "text"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")
