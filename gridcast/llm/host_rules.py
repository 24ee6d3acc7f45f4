"""Quality rules judged per document and per host.

Each document is tested by simple text rules.  A host's share of failing documents is
shrunk towards the corpus by an empirical beta prior, so that a host with few documents
needs more evidence; hosts whose shrunken share is too high lose all of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.joins import join_small
from gridcast.llm.words import (
    SPACED_WORDS,
    byte_set,
    hash_spans,
    per_text_sum,
    rolling,
    split_spans,
    split_words,
    text_slices,
)
from gridcast.session import materialize

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_LINES = ~byte_set((0x0A, 0x0A))
_TEXT_SEED = np.uint64(0xD6E8FEB86659FD93)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A host is rejected when its shrunken share of failing documents is above this.
MAX_FAILED_SHARE = 0.5

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _seen_again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it is a repeat of an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    later[order[1:][same]] = True
    return twice, later


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in `STATS` for each text.

    word_chars: code points in words; n_symbols: characters of ``#*$%&|<>``; n_dup_lines:
    lines with a word that equal an earlier line; n_repeat_words: words inside 3-word
    windows found at least twice in the text."""
    words = split_words(texts)
    data, offsets = words.data, words.offsets
    text = words.text_of()
    chars = SPACED_WORDS[data] & ((data & 0xC0) != 0x80)

    windows = rolling(words.hashes(lower=False), 3)
    own = text[: len(windows)]
    valid = own == text[2:] if len(windows) else np.zeros(0, dtype=bool)
    twice, _ = _seen_again(windows[valid] ^ (own[valid].astype(np.uint64) * _TEXT_SEED))
    covered = np.zeros(len(text), dtype=bool)
    at = np.flatnonzero(valid)[twice]
    for i in range(3):
        covered[at + i] = True

    lines = split_spans(data, offsets, _LINES)
    first_word = np.searchsorted(words.starts, lines.starts)
    worded = (first_word < len(words.starts)) & (np.append(words.starts, len(data))[first_word] < lines.ends)
    line_keys = hash_spans(data, lines.starts, lines.ends, lower=False) ^ (lines.text_of().astype(np.uint64) * _TEXT_SEED)
    repeated = np.zeros(len(line_keys), dtype=bool)
    repeated[np.flatnonzero(worded)[_seen_again(line_keys[worded])[1]]] = True

    return {
        "n_words": words.per_text.astype(np.int64),
        "word_chars": per_text_sum(chars, offsets),
        "n_symbols": per_text_sum(SYMBOLS[data], offsets),
        "n_dup_lines": per_text_sum(repeated, lines.first),
        "n_repeat_words": per_text_sum(covered, words.first),
    }


def fails_rules(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or too many of them in repeated windows."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: (doc_id, host, the counts of `STATS`, base_failed).

    A null text counts as empty; null ids and hosts stay null; repeated rows stay."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            stats = text_statistics(part.column("text"))
            columns = [part.column("doc_id"), part.column("host"), *(pa.array(stats[c], pa.int64()) for c in STATS), pa.array(fails_rules(stats))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "host", *STATS, "base_failed"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, host string, " + ", ".join(f"{c} long" for c in STATS) + ", base_failed boolean")


def host_verdicts(stats: DataFrame, max_failed_share: float = MAX_FAILED_SHARE) -> DataFrame:
    """One row per host: (host, n_docs, n_failed, failed_share, host_failed).

    The beta prior has the mean of the hosts' shares and the variance that is left of them
    once the noise of drawing so few documents is taken off (method of moments for the
    beta-binomial, hosts weighing by their documents).  So it grows strong where hosts hardly
    differ.  Documents without a host share the null host, which is never rejected."""
    hosts = materialize(stats.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")))
    share = F.col("n_failed") / F.col("n_docs")
    n = F.sum("n_docs")
    sums = F.sum("n_failed") / n, F.sum(F.col("n_docs") * share * share) / n, (F.count("*") - 1) / n, F.sum(F.col("n_docs") * F.col("n_docs")) / (n * n)
    mean, square, noise, crowding = (x or 0.0 for x in hosts.agg(*sums).first())
    chance, room = mean * (1 - mean), 1 - crowding - noise
    alike = ((square - mean * mean) / chance - noise) / room if chance > 0 and room > 1e-9 else 0.0
    strength = min(max(1 / max(alike, 1e-9) - 1, 1.0), 1000.0)
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumn("failed_share", shrunk).withColumn("host_failed", F.col("host").isNotNull() & (F.col("failed_share") > max_failed_share))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """`document_statistics` with the host's verdict: kept is false for documents that fail
    a rule themselves or whose host is rejected."""
    stats = materialize(document_statistics(docs, id_col, text_col, host_col))
    verdicts = host_verdicts(stats).select(F.col("host").alias("judged_host"), "failed_share", "host_failed")
    joined = join_small(stats, verdicts, F.col("host").eqNullSafe(F.col("judged_host")))
    return joined.drop("judged_host").withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that `judge_documents` keeps, with all of their columns."""
    verdicts = host_verdicts(document_statistics(docs, id_col, text_col, host_col))
    bad_hosts = verdicts.where("host_failed").select(F.col("host").alias("_bad_host"))
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(iter([batch]), batch.schema.names[at]):
                good = ~fails_rules(text_statistics(part.column(at)))
                yield part.filter(pa.array(good))

    good = docs.mapInArrow(run, docs.schema)
    return join_small(good, bad_hosts, F.col(host_col).cast("string") == F.col("_bad_host"), how="left_anti")
