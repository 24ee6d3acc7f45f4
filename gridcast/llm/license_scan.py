"""Licence scan by diagonal voting.

Rolling word k-grams of a text are joined to the positions of the same k-grams in known
notices.  Hits of one passage share the diagonal text position minus notice position, so
hits vote for their diagonal; neighbouring diagonals, which arise where words were added
or left out, are merged; a merged span counts if enough of the notice's own positions, each
taken once, stand in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.license_texts import BASE_PHRASES, NOTICES
from gridcast.llm.words import PLAIN_WORDS, listed, rolling, split_words, text_slices
from gridcast.session import materialize

#: Words per k-gram; a phrase of fewer words is one k-gram of its own length.
GRAM_WORDS = 3
#: Diagonals this far apart still belong to one passage.
MAX_SHIFT = 3
#: Share of a notice's k-grams that a passage must hold, in order, to count.
MIN_COVERAGE = 0.8

_GRAMS = "array<struct<at: int, gram: long>>"


def _gram_table(notices: tuple[tuple[str, str], ...], base: bool, start: int) -> list[tuple]:
    """Rows (gram, notice, label, base, notice_at, notice_grams) of every k-gram position."""
    rows = []
    for number, (label, text) in enumerate(notices, start):
        hashes = split_words(pa.array([text]), PLAIN_WORDS).hashes()
        grams = rolling(hashes, min(GRAM_WORDS, len(hashes))).view(np.int64).tolist()
        rows += [(g, number, label, base, i, len(grams)) for i, g in enumerate(grams)]
    return rows


def gram_rows(docs: DataFrame, sizes: list[int], wanted: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """One row per document: its id, number of words, and the k-grams that some notice has.

    `wanted` is the notices' own bounded list of k-grams; leaving out all others here is the
    same join, done before rows are sent on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"), PLAIN_WORDS)
            hashes, text = words.hashes(), words.text_of()
            at, grams = [], []
            for k in sizes:
                rolled = rolling(hashes, k)
                found = wanted[np.minimum(np.searchsorted(wanted, rolled), len(wanted) - 1)] == rolled
                hits = np.flatnonzero(found & (text[: len(rolled)] == text[k - 1 :]) if len(rolled) else found)
                at.append(hits)
                grams.append(rolled[hits])
            at, grams = np.concatenate(at), np.concatenate(grams)
            order = np.argsort(at, kind="stable")
            at, grams = at[order], grams[order]
            own = text[at]
            structs = pa.StructArray.from_arrays([pa.array((at - words.first[own]).astype(np.int32)), pa.array(grams.view(np.int64))], names=["at", "gram"])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.per_text.astype(np.int64)), listed(structs, np.searchsorted(at, words.first))],
                names=["doc_id", "n_words", "grams"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, grams {_GRAMS}")


def license_passages(spark: SparkSession, grams: DataFrame, table: list[tuple], min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Verified passages (row_id, notice, label, base, start, coverage) of rows (row_id, grams)."""
    notices = spark.createDataFrame(table, "gram long, notice int, label string, base boolean, notice_at int, notice_grams int")
    hits = grams.select("row_id", F.inline("grams")).join(F.broadcast(notices), "gram")
    diagonals = hits.withColumn("diagonal", F.col("at") - F.col("notice_at"))
    # a base phrase counts only word by word, so its diagonals stay apart
    near = Window.partitionBy("row_id", "notice").orderBy("diagonal", "at")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near) > F.when(F.col("base"), 0).otherwise(MAX_SHIFT), F.lit(True))
    merged = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("passage", F.sum("apart").over(near.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row_id", "notice", "label", "base", "notice_grams", "passage")
        .agg(F.count_distinct("notice_at").alias("hits"), F.min("at").alias("start"))
    )
    coverage = F.least(F.lit(1.0), F.col("hits") / F.col("notice_grams"))
    return merged.withColumn("coverage", coverage).where(F.col("coverage") >= F.when(F.col("base"), 1.0).otherwise(min_coverage)).drop("passage", "hits", "notice_grams")


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score).

    n_base counts the places of the base phrases, first_word and last_word are the smallest
    and largest of their starts.  labels adds those of verified notices; score is the best
    coverage of any notice, 0 without one.  A null text counts as empty; repeated rows and
    null ids each keep a row of their own."""
    table = _gram_table(BASE_PHRASES, True, 0) + _gram_table(notices, False, len(BASE_PHRASES))
    sizes = sorted({min(GRAM_WORDS, split_words(pa.array([t]), PLAIN_WORDS).per_text[0]) for _, t in (*BASE_PHRASES, *notices)})
    wanted = np.unique(np.array([row[0] for row in table], dtype=np.int64).view(np.uint64))
    found = gram_rows(docs, [int(k) for k in sizes], wanted, id_col, text_col)
    rows = materialize(found.withColumn("row_id", F.monotonically_increasing_id()))
    passages = license_passages(docs.sparkSession, rows.where(F.size("grams") > 0), table)
    base = F.col("base")
    per_row = passages.groupBy("row_id").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("coverage").alias("score"),
    )
    return rows.join(per_row, "row_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
