"""Exact near-duplicate classes by a Jaccard join on word n-grams.

Two texts link when their sets of word n-grams are similar enough.  Equal sets are one
node.  Each node lists its n-grams from the rarest on; similar sets must share one among
the first few (the prefix), so only nodes with a common prefix n-gram meet.  There, filters
on sizes, on positions in the prefix and on the sets' parity sketches (a lower bound of the
number of n-grams that only one of them has) leave few pairs, and each of these is verified
once on the whole sets.  Pairs whose ends are already connected are not needed for
classes: they are looked at again only where a verification failed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.counts import binned_counts
from gridcast.llm.joins import join_small, linked_classes
from gridcast.llm.words import _mixed, distinct_per_text, listed, shingles, split_words, text_slices
from gridcast.session import materialize

_BIN_BITS = 20
#: Bits of a parity sketch; larger sets get more.
_SKETCH_BITS = 1024
#: Nodes of one prefix n-gram that meet in one group; more are dealt over pairs of parts.
_BUCKET_NODES = 20_000
#: Rows of prefix n-grams that one group takes on average.
_GROUP_ROWS = 100_000


@dataclass(frozen=True)
class Likeness:
    """Sets of `words`-grams link when 100 * shared >= percent * all."""

    words: int = 5
    percent: int = 80

    def prefix(self, sizes: np.ndarray) -> np.ndarray:
        """How many of a set's rarest n-grams must hold one of any similar set."""
        return np.where(sizes > 0, sizes - -(-sizes * self.percent // 100) + 1, 0)

    def most_different(self, sizes: np.ndarray) -> np.ndarray:
        """N-grams that only one of two sets may have, given the sum of their sizes."""
        return sizes * (100 - self.percent) // (100 + self.percent)


def parity_sketches(grams: np.ndarray, first: np.ndarray) -> list[bytes]:
    """For each set, whether an odd number of its n-grams fall into each of its bins.

    Folding a sketch in halves gives the sketch with fewer bins."""
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        bits = max(_SKETCH_BITS, 1 << max(0, (b - a).bit_length() + 1))
        odd = np.bincount((grams[a:b] & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        out.append(np.packbits(odd.astype(bool)).tobytes())
    return out


def folded(sketches: list[bytes], size: int) -> np.ndarray:
    """Sketches as rows of `size` bytes."""
    out = np.zeros((len(sketches), size), dtype=np.uint8)
    for length in {len(s) for s in sketches}:
        at = [i for i, s in enumerate(sketches) if len(s) == length]
        rows = np.frombuffer(b"".join(sketches[i] for i in at), dtype=np.uint8)
        out[at] = np.bitwise_xor.reduce(rows.reshape(len(at), length // size, size), axis=1)
    return out


def set_keys(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit key per set; equal sets have equal keys."""
    sums = np.zeros(len(grams) + 1, dtype=np.uint64)
    np.cumsum(_mixed(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)), out=sums[1:])
    return _mixed(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def gram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word n-grams in ascending order of their hashes."""
    split = split_words(texts)
    return distinct_per_text(*shingles(split.hashes(), split.first, words))


def document_nodes(rows: DataFrame, likeness: Likeness) -> DataFrame:
    """One row per document: (doc_id, doc_key, n_shingles, node, prefix, sketch).

    N-grams are ordered by how many fall into their bin of the corpus counts, then by hash:
    one order for all documents, which puts frequent n-grams last."""
    counts = binned_counts(rows, "text", lambda texts: gram_sets(texts, likeness.words)[0], _BIN_BITS)
    levels = (4 * np.log2(np.maximum(counts, 1))).astype(np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            grams, first = gram_sets(part.column("text"), likeness.words)
            sizes = np.diff(first)
            common = levels[(grams >> np.uint64(64 - _BIN_BITS)).astype(np.int64)].astype(np.uint64)
            order = (common << np.uint64(56)) | (grams >> np.uint64(8))
            wanted = likeness.prefix(sizes)
            ends = np.concatenate([[0], np.cumsum(wanted)])
            prefix = np.zeros(ends[-1], dtype=np.uint64)
            for i, (a, b, n) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), wanted.tolist(), strict=True)):
                if n:
                    prefix[ends[i] : ends[i + 1]] = np.sort(np.partition(order[a:b], n - 1)[:n])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("doc_key"),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(set_keys(grams, first).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(prefix.view(np.int64))),
                    pa.array(parity_sketches(grams, first), pa.binary()),
                ],
                names=["doc_id", "doc_key", "n_shingles", "node", "prefix", "sketch"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, doc_key long, n_shingles long, node long, prefix array<long>, sketch binary")


def close_pairs(bucket: np.ndarray, node: np.ndarray, size: np.ndarray, place: np.ndarray, sketch: list[bytes], likeness: Likeness) -> np.ndarray:
    """Pairs (smaller node, larger node) inside buckets that pass every filter."""
    order = np.lexsort((size, bucket))
    bucket, node, size, place = bucket[order], node[order], size[order], place[order]
    lengths = np.array([len(s) for s in sketch])[order]
    sketch = [sketch[i] for i in order.tolist()]
    # at each length, the sketches that are as long or longer, and where each row's stands
    tables = {}
    for n in set(lengths.tolist()):
        large = lengths >= n
        tables[n] = (np.cumsum(large) - 1, folded([sketch[i] for i in np.flatnonzero(large).tolist()], n))
    found = []
    left = np.arange(len(bucket))
    for step in range(1, len(bucket)):
        left = left[left + step < len(bucket)]
        right = left + step
        # sizes ascend, so once a partner is too large all later ones are
        near = (bucket[left] == bucket[right]) & (100 * size[left] >= likeness.percent * size[right])
        left = left[near]
        if not len(left):
            break
        right = left + step
        total = size[left] + size[right]
        most = likeness.most_different(total)
        after = np.minimum(size[left] - place[left], size[right] - place[right])
        can = (total - 2 * after <= most) & (node[left] != node[right])
        a, b, most = left[can], right[can], most[can]
        for n, (row, table) in tables.items():
            own = np.flatnonzero(lengths[a] == n)
            for at in np.array_split(own, len(own) * n // (1 << 24) + 1):
                apart = np.bitwise_count(table[row[a[at]]] ^ table[row[b[at]]]).sum(axis=1, dtype=np.int64)
                hit = at[apart <= most[at]]
                found.append(np.stack([np.minimum(node[a[hit]], node[b[hit]]), np.maximum(node[a[hit]], node[b[hit]])], axis=1))
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), dtype=np.int64)


def _spanning(pairs: np.ndarray) -> np.ndarray:
    """Just enough of the pairs to connect what all of them connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    keep = []
    for i, (a, b) in enumerate(pairs.tolist()):
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
            keep.append(i)
    return pairs[keep]


def _pairs_to_verify(meetings: DataFrame, nodes: DataFrame, likeness: Likeness, groups: int) -> DataFrame:
    """Candidate pairs (a, b).  Without a column class_id in `nodes`, a spanning part of them;
    with it, all whose classes differ."""
    by_class = "class_id" in nodes.columns
    columns = ["node", "n_shingles", "sketch"] + ["class_id"] * by_class
    rows = meetings.join(nodes.select(*columns), "node").withColumn("group", F.pmod("bucket", F.lit(groups)))

    def meet(table: pa.Table) -> pa.Table:
        bucket, node, size, place = (table.column(c).to_numpy() for c in ("bucket", "node", "n_shingles", "place"))
        pairs = close_pairs(bucket, node, size, place, table.column("sketch").to_pylist(), likeness)
        if by_class:
            names, at = np.unique(node, return_index=True)
            own = table.column("class_id").to_numpy()[at][np.searchsorted(names, pairs)]
            pairs = pairs[own[:, 0] != own[:, 1]]
        else:
            pairs = _spanning(pairs)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return rows.groupBy("group").applyInArrow(meet, "a long, b long").distinct()


def verified_pairs(rows: DataFrame, pairs: DataFrame, nodes: DataFrame, likeness: Likeness) -> DataFrame:
    """`pairs` with a column `linked`: whether the whole sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc_key"), "node")
    texts = join_small(rows, wanted.select("doc_key"), "doc_key", "left_semi")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            grams, first = gram_sets(part.column("text"), likeness.words)
            yield pa.RecordBatch.from_arrays([pa.array(set_keys(grams, first).view(np.int64)), listed(pa.array(grams.view(np.int64)), first)], names=["node", "grams"])

    sets = materialize(texts.mapInArrow(whole, "node long, grams array<long>").dropDuplicates(["node"]))
    of_a, of_b = (sets.select(F.col("node").alias(c), F.col("grams").alias(f"grams_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    compared = pairs.join(of_a, "a").join(of_b, "b").select("a", "b", shared.alias("shared"), (F.size("grams_a") + F.size("grams_b")).alias("both"))
    return compared.select("a", "b", (100 * F.col("shared") >= likeness.percent * (F.col("both") - F.col("shared"))).alias("linked"))


def near_duplicate_classes(docs: DataFrame, likeness: Likeness = Likeness(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (doc_id, doc_key, n_shingles, component_id, class_id).

    component_id is the smallest id that links lead to from the document, itself included.
    A text without words links with nothing, not even its like.  A document with fewer words
    than an n-gram has one shingle, its whole text.  Null ids stay null and never name a
    class that has another id.  doc_key is ``xxhash64`` of id and text; class_id names the
    class whatever its ids are, and is null without words."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("doc_key"), F.col(text_col).alias("text"))
    documents = materialize(document_nodes(rows, likeness))
    nodes = materialize(
        documents.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min(F.struct("doc_key", "n_shingles", "prefix", "sketch")).alias("x"))
        .select("node", "x.*")
    )
    places = nodes.select("node", F.posexplode("prefix").alias("place", "gram"))
    shared = places.groupBy("gram").agg(F.count("*").alias("held")).where("held > 1")
    parts = (F.col("held") / _BUCKET_NODES).cast("int") + 1
    part = F.pmod(F.xxhash64("node"), parts)
    # a crowded n-gram's nodes are dealt over parts, and every two parts meet in one bucket
    other = F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    meetings = materialize(
        places.join(shared, "gram")
        .select("node", "place", "gram", part.alias("part"), other)
        .select("node", "place", F.xxhash64("gram", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"))
    )
    groups = meetings.count() // _GROUP_ROWS + 1
    pairs = _pairs_to_verify(meetings, nodes, likeness, groups)
    checked = materialize(verified_pairs(rows, materialize(pairs), nodes, likeness))
    links = checked.where("linked")
    classes = linked_classes(links)

    refuted = checked.where("not linked")
    if refuted.limit(1).count():
        # pairs left out may still link what a refuted pair was to connect
        supposed = linked_classes(checked).withColumnRenamed("class_id", "supposed").withColumnRenamed("id", "node")
        doubtful = refuted.select(F.col("a").alias("node")).join(supposed, "node").select("supposed").distinct()
        again = supposed.join(doubtful, "supposed", "left_semi").join(classes.withColumnRenamed("id", "node"), "node", "left")
        again = materialize(again.select("node", F.coalesce("class_id", "node").alias("class_id")))
        open_nodes = join_small(nodes, again, "node", "inner")
        open_meetings = join_small(meetings, again.select("node"), "node", "left_semi")
        more = _pairs_to_verify(open_meetings, open_nodes, likeness, groups).join(checked.select("a", "b"), ["a", "b"], "left_anti")
        more = verified_pairs(rows, materialize(more), nodes, likeness).where("linked")
        classes = linked_classes(links.unionByName(more))

    named = documents.select("doc_id", "doc_key", "n_shingles", "node").join(classes.withColumnRenamed("id", "node"), "node", "left")
    # texts without words are classes of their own
    alone = F.when(F.col("n_shingles") > 0, F.coalesce("class_id", "node"))
    named = materialize(named.select("doc_id", "doc_key", "n_shingles", alone.alias("class_id")))
    smallest = named.where("class_id is not null").groupBy("class_id").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("n")).where("n > 1")
    found = join_small(named, smallest, "class_id")
    return found.select("doc_id", "doc_key", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"), "class_id")


def keep_one_of_each(docs: DataFrame, likeness: Likeness = Likeness(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each class, the one with the smallest id
    (and smallest text key among equal ids) stays, and of rows that repeat its id and text,
    any one.  Texts without words all stay."""
    found = materialize(near_duplicate_classes(docs, likeness, id_col, text_col).where("class_id is not null"))
    first = found.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key")).alias("first"))
    goes = found.join(first, "class_id").where("doc_key <> first.doc_key").select("doc_key").distinct()
    repeated = materialize(found.groupBy("doc_key").count().where("count > 1").join(goes, "doc_key", "left_anti").select("doc_key"))
    doc_key = F.xxhash64(id_col, text_col)
    kept = join_small(docs, goes, doc_key == goes["doc_key"], "left_anti")
    if not repeated.limit(1).count():
        return kept
    once = join_small(docs, repeated, doc_key == repeated["doc_key"], "left_semi").dropDuplicates([id_col, text_col])
    return join_small(kept, repeated, doc_key == repeated["doc_key"], "left_anti").unionByName(once)
