"""Line deduplication with a template tree.

Lines are parsed to a fixed depth: by their number of words, then by their leading words,
where words with a digit count as variable.  In each leaf, words that are rare at their
place beside the rest of their line are variable fields too; what is left is the line's
template.  Templates that recur across documents are dropped, except in the first document
that has them, and so are long lines that recur word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.counts import binned_counts
from gridcast.llm.joins import join_small
from gridcast.llm.words import _mixed, byte_set, hash_spans, listed, split_spans, split_words, text_slices
from gridcast.session import materialize

#: Documents that must share a template before it is dropped.
MIN_DOCS = 3
#: Lines of more words are dropped from the second document on that has the very same line.
LONG_WORDS = 50
#: Shorter lines are left alone.
MIN_WORDS = 5
#: Words that name a leaf of the tree, after the number of words.  With fewer, much unrelated
#: prose shares leaves, and the more so the larger the corpus.
LEADING_WORDS = 4
#: Share of a template's words that must be fixed.
MIN_FIXED = 0.7
#: A word is fixed if it occurs at its place at least this often for each line of the template.
#: As a share, it tells fields from fixed words in corpora of any size.
FIXED_SHARE = 0.5
_LINES = ~byte_set((0x0A, 0x0A))
_DIGITS = byte_set((0x30, 0x39))
_VARIABLE = np.uint64(1)
#: Tables that let lines of rare leaves be skipped have this many bits for each frequent leaf, up to a fixed size.
_LEAF_BITS = 32


class ParsedLines:
    """The lines of a slice of texts that have enough words, and their leaves."""

    def __init__(self, texts: pa.Array, min_words: int, depth: int):
        words = split_words(texts)
        lines = split_spans(words.data, words.offsets, _LINES)
        hashes = words.hashes()
        digits = np.concatenate([[0], np.cumsum(_DIGITS[words.data])])
        self.tokens = np.where(digits[words.ends] > digits[words.starts], _VARIABLE, hashes)
        first = np.searchsorted(words.starts, np.append(lines.starts, len(words.data)))
        size = np.diff(first)
        long = np.flatnonzero(size >= min_words)
        self.first, self.size = first[:-1][long], size[long]
        self.text = lines.text_of()[long]
        ends = np.concatenate([[0], np.cumsum(words.data == 0x0A)])
        self.number = ends[lines.starts[long]] - ends[words.offsets[self.text]]
        leaf = self.size.astype(np.uint64)
        for i in range(min(depth, min_words)):
            leaf = _mixed(leaf ^ self.tokens[self.first + i])
        self.leaf = leaf
        self.line = hash_spans(words.data, lines.starts[long], lines.ends[long], lower=True)


def frequent_leaves(docs: DataFrame, min_docs: int, min_words: int) -> DataFrame:
    """The leaves (leaf, n_docs) that at least `min_docs` documents have lines in, or two
    documents long lines."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            lines = ParsedLines(part.column("text"), min_words, LEADING_WORDS)
            # each document counts once, however many lines it has in a leaf
            once = np.unique(lines.leaf ^ _mixed(lines.text.astype(np.uint64)), return_index=True)[1]
            leaf, at, n = np.unique(lines.leaf[once], return_index=True, return_counts=True)
            at = once[at]
            long = lines.size[at] > LONG_WORDS
            yield pa.RecordBatch.from_arrays([pa.array(leaf.view(np.int64)), pa.array(long), pa.array(n.astype(np.int64))], names=["leaf", "long", "n"])

    counts = docs.mapInArrow(count, "leaf long, long boolean, n long").groupBy("leaf", "long").agg(F.sum("n").alias("n_docs"))
    return counts.where((F.col("n_docs") >= min_docs) | (F.col("long") & (F.col("n_docs") > 1))).drop("long")


def _shared_lines(docs: DataFrame, leaves: DataFrame, n_leaves: int, min_words: int) -> DataFrame:
    """Every line of the given leaves: (doc_id, doc_key, line_no, leaf, line, fresh, tokens);
    fresh is 1 where the document has the line for the first time."""
    # a table of fixed greatest size keeps most other lines from being sent on; the join is exact
    bits = min(22, max(14, (n_leaves * _LEAF_BITS).bit_length()))
    often = np.packbits(binned_counts(leaves, "leaf", lambda leaf: leaf.to_numpy().view(np.uint64), bits) > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.unpackbits(often).view(bool)
        for part in text_slices(batches, "text"):
            lines = ParsedLines(part.column("text"), min_words, LEADING_WORDS)
            at = np.flatnonzero(frequent[(lines.leaf >> np.uint64(64 - bits)).astype(np.int64)])
            ends = np.concatenate([[0], np.cumsum(lines.size[at])])
            spots = np.arange(ends[-1]) + np.repeat(lines.first[at] - ends[:-1], lines.size[at])
            keys = part.take(pa.array(lines.text[at]))
            fresh = np.zeros(len(at), dtype=np.int32)
            fresh[np.unique(lines.line[at] ^ _mixed(lines.text[at].astype(np.uint64)), return_index=True)[1]] = 1
            yield pa.RecordBatch.from_arrays(
                [
                    keys.column("doc_id"),
                    keys.column("doc_key"),
                    pa.array(lines.number[at].astype(np.int32)),
                    pa.array(lines.leaf[at].view(np.int64)),
                    pa.array(lines.line[at].view(np.int64)),
                    pa.array(fresh),
                    listed(pa.array(lines.tokens[spots].view(np.int64)), ends),
                ],
                names=["doc_id", "doc_key", "line_no", "leaf", "line", "fresh", "tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    lines = docs.mapInArrow(run, f"doc_id {kind}, doc_key long, line_no int, leaf long, line long, fresh int, tokens array<long>")
    return join_small(lines, leaves.select("leaf"), "leaf", "left_semi")


def line_templates(lines: DataFrame, min_docs: int, min_fixed: float) -> DataFrame:
    """The template of each distinct line that has one: (row, template), where row is
    ``xxhash64`` of leaf and line.

    Words are counted at their places over the whole leaf.  The least count among the most
    frequent `min_fixed` of a line's words tells how many lines can share its template; words
    with less than `FIXED_SHARE` of that are fields.  So neither a larger template in the same
    leaf nor a line with very many copies hides a template.

    The leading words are those of the leaf, so they are counted together, as one word.  A line that has its leaf for itself is its own template."""
    distinct = materialize(lines.groupBy("leaf", "line").agg(F.sum("fresh").alias("n_docs"), F.first("tokens").alias("tokens")))
    varied = materialize(distinct.groupBy("leaf").agg(F.count("*").alias("n_lines")).where("n_lines > 1").select("leaf"))
    alone = join_small(distinct, varied, "leaf", "left_anti").where(F.col("n_docs") >= min_docs).select(F.xxhash64("leaf", "line").alias("row"), F.xxhash64("leaf", "line").alias("template"))
    variable = F.lit(int(_VARIABLE)).cast("long")
    n_leading = F.size(F.filter(F.slice("tokens", 1, LEADING_WORDS), lambda x: x != variable))
    later = F.transform(F.slice("tokens", LEADING_WORDS + 1, F.size("tokens")), lambda x, i: F.when(x != variable, F.xxhash64("leaf", i, x)))
    needed = F.greatest(F.ceil(F.size("tokens") * min_fixed), F.lit(1)).cast("int") - n_leading
    lines_of_words = join_small(distinct, varied, "leaf", "left_semi").withColumn("spot", F.explode(F.concat(F.array("leaf"), F.array_compact(later))))
    # words at their places, and lines, go by one hash each: these are the most rows of all
    words = lines_of_words.select(F.xxhash64("leaf", "line").alias("row"), "n_docs", needed.alias("needed"), "spot")
    counts = words.groupBy("spot").agg(F.sum("n_docs").alias("n")).where(F.col("n") >= min_docs)
    frequent = join_small(words.drop("n_docs"), counts, "spot", "inner")
    per_line = frequent.groupBy("row", "needed").agg(F.sort_array(F.collect_list(F.struct("spot", "n"))).alias("words"))
    # no word is more frequent than those of the leaf
    support = F.get(F.sort_array(F.transform("words", lambda x: x["n"]), asc=False), F.greatest("needed", F.lit(0)))
    fixed = F.filter("words", lambda x: x["n"] >= FIXED_SHARE * F.col("support"))
    template = F.xxhash64(F.transform(fixed, lambda x: x["spot"]))
    return per_line.withColumn("support", support).where("support is not null").select("row", template.alias("template")).union(alone)


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = MIN_DOCS, min_words: int = MIN_WORDS, min_fixed: float = MIN_FIXED
) -> DataFrame:
    """The lines to drop, one row per document that has any: (doc_key, repeated), where
    repeated lists line numbers from 0 and doc_key is ``xxhash64`` of id and text.

    The first document of a template, by id, keeps its lines."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("doc_key"), F.col(text_col).alias("text"))
    leaves = materialize(frequent_leaves(rows, min_docs, min_words))
    lines = materialize(_shared_lines(rows, leaves, leaves.count(), min_words))
    templates = line_templates(lines, min_docs, min_fixed).withColumn("least", F.lit(min_docs))
    place = ["doc_id", "doc_key", "line_no"]
    alike = join_small(lines.select(*place, F.xxhash64("leaf", "line").alias("row")), templates, "row", "inner").select(*place, "template", "least")
    same = lines.where(F.size("tokens") > LONG_WORDS).select(*place, F.xxhash64("leaf", "line").alias("template"), F.lit(2).alias("least"))
    held = materialize(alike.union(same))
    per_doc = held.groupBy("template", "least", "doc_key").agg(F.min("doc_id").alias("doc_id"))
    owners = per_doc.groupBy("template", "least").agg(F.count("*").alias("n_docs"), F.min(F.struct("doc_id", "doc_key")).alias("owner"))
    shared = owners.where(F.col("n_docs") >= F.col("least")).select("template", F.col("owner.doc_key").alias("owner_key"))
    dropped = join_small(held, shared, "template", "inner").where("doc_key <> owner_key")
    return dropped.groupBy("doc_key").agg(F.collect_set("line_no").alias("repeated"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", count_col: str = "n_dropped", **options) -> DataFrame:
    """All documents and columns, with repeated lines taken out of the text and their number
    in `count_col`.

    A null text stays null; a text whose lines are all repeated becomes empty; equal rows
    are treated alike."""
    drops = repeated_lines(docs, id_col, text_col, **options)
    joined = join_small(docs.withColumn("_key", F.xxhash64(id_col, text_col)), drops.select(F.col("doc_key").alias("_key"), F.col("repeated").alias("_repeated")), "_key")
    lines = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_repeated", i))
    text = F.when(F.col("_repeated").isNull(), F.col(text_col)).otherwise(F.array_join(lines, "\n"))
    n_dropped = F.when(F.col("_repeated").isNull(), 0).otherwise(F.size("_repeated"))
    return joined.select(*(text.alias(c) if c == text_col else F.col(c) for c in docs.columns if c != count_col), n_dropped.alias(count_col))
