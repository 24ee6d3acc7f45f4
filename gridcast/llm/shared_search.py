"""Ranked search for many queries at once that computes what they share only once.

Queries that hold the same terms would add up the same contributions for every document.
So the sets of terms that several queries share are mined first.  They form a graph: terms
that always occur together are one node, and two nodes that occur together in several
queries make a further node.  For each slice of documents every node's scores are added up
once, from the nodes below it, and each query adds up the few nodes that cover its terms.

Queries are taken in blocks of bounded size, so neither the driver nor a task ever holds more
than one block; a document's scores are only kept while they are among a query's best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.words import PLAIN_WORDS, distinct_per_text, listed, split_words, text_slices
from gridcast.session import materialize

TOP = 50
#: Queries of one block, and terms of all of them, on average.
BLOCK_QUERIES = 1_000
BLOCK_TERMS = 100_000
#: Nodes among which pairs are mined, those of most queries first.
_MINED_NODES = 2_048
#: Documents whose scores are added up together.
_SLICE_DOCS = 512
#: Rows that a task gathers before it drops all but each query's best.
_POOL_ROWS = 30_000


@dataclass(frozen=True)
class SharedSums:
    """How queries add up their terms: each term's node, the sums of two nodes in the order
    in which they can be computed, and the nodes that make up each query."""

    node_of_term: np.ndarray
    sums: list[tuple[int, int]]
    parts: list[np.ndarray]

    @property
    def first_sum(self) -> int:
        return int(self.node_of_term.max(initial=-1)) + 1


def mine_shared_sums(queries: list[np.ndarray], n_terms: int) -> SharedSums:
    """Find sets of terms that several queries share; each query lists its distinct terms.

    Which sets are found decides how much is computed, never the results."""
    query = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
    term = np.concatenate([*queries, np.zeros(0, dtype=np.int64)]).astype(np.int64)
    order = np.lexsort((query, term))
    holders = np.split(query[order], np.flatnonzero(np.diff(term[order])) + 1) if len(term) else []
    atoms: dict[bytes, int] = {}
    node_of_term = np.zeros(n_terms, dtype=np.int64)
    for t, held in zip(np.unique(term).tolist(), holders, strict=True):
        node_of_term[t] = atoms.setdefault(held.tobytes(), len(atoms))
    parts = [set(np.unique(node_of_term[q]).tolist()) for q in queries]
    used = [np.frombuffer(held, dtype=query.dtype) for held in atoms]
    sums: list[tuple[int, int]] = []
    while True:
        shared = sorted((n for n, held in enumerate(used) if len(held) > 1), key=lambda n: -len(used[n]))[:_MINED_NODES]
        holds = np.zeros((len(queries), len(shared)), dtype=np.float32)
        for column, n in enumerate(shared):
            holds[used[n], column] = 1
        together = holds.T @ holds
        np.fill_diagonal(together, 0)
        partner = together.argmax(axis=1) if len(shared) else np.zeros(0, dtype=np.int64)
        count = together[np.arange(len(shared)), partner]
        free = set(range(len(shared)))
        before = len(sums)
        for a in np.argsort(-count, kind="stable").tolist():
            b = int(partner[a])
            if count[a] < 2 or a not in free or b not in free:
                continue
            free -= {a, b}
            pair = shared[a], shared[b]
            both = np.intersect1d(used[pair[0]], used[pair[1]])
            for q in both.tolist():
                parts[q] = parts[q] - set(pair) | {len(used)}
            for n in pair:
                used[n] = np.setdiff1d(used[n], both)
            used.append(both)
            sums.append(pair)
        if len(sums) == before:
            return SharedSums(node_of_term, sums, [np.array(sorted(p), dtype=np.int64) for p in parts])


def document_terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of the sorted vocabulary in texts: (text, term, occurrences), and each text's
    number of terms of any kind."""
    words = split_words(texts, PLAIN_WORDS)
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[at] == hashes
    spots, n = np.unique(words.text_of()[known] * len(vocabulary) + at[known], return_counts=True)
    return spots // len(vocabulary), spots % len(vocabulary), n, words.per_text


def term_counts(rows: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the documents that hold each term of
    the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 2, dtype=np.int64)
        for part in text_slices(batches, "text"):
            _, term, _, sizes = document_terms(part.column("text"), vocabulary)
            total[:-2] += np.bincount(term, minlength=len(vocabulary))
            total[-2:] += (sizes > 0).sum(), sizes.sum()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["term", "n"])

    out = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    for term, n in rows.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return int(out[-2]), int(out[-1]), out[:-2]


def best_rows(found: pa.Table, top: int) -> tuple[pa.Table, np.ndarray]:
    """The `top` rows of each query by descending score and ascending id, and their ranks from 0."""
    order = pc.sort_indices(found, [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
    query = found.column("query").to_numpy()[order.to_numpy()]
    heads = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else np.zeros(0, dtype=np.int64)
    rank = np.arange(len(query)) - np.repeat(heads, np.diff(np.append(heads, len(query))))
    return found.take(order.filter(pa.array(rank < top))), rank[rank < top]


def block_scores(rows: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, plan: SharedSums, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """Each task's best documents for every query: (query, doc_id, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = np.ones(len(plan.parts), dtype=np.int64)
        pool: list[pa.Table] = []
        waiting = 0
        first_sum, n_nodes = plan.first_sum, plan.first_sum + len(plan.sums)

        if not plan.parts:
            return

        def keep_best() -> None:
            best, rank = best_rows(pa.concat_tables(pool), top)
            last = rank == top - 1
            floor[best.column("query").to_numpy()[last]] = best.column("score").to_numpy()[last]
            pool[:] = [best]

        for large in text_slices(batches, "text"):
            for i in range(0, large.num_rows, _SLICE_DOCS):
                part = large.slice(i, _SLICE_DOCS)
                text, term, n, sizes = document_terms(part.column("text"), vocabulary)
                length = 50 + 50 * sizes * n_docs // max(n_terms, 1)
                sums = np.zeros((n_nodes, part.num_rows), dtype=np.int64)
                np.add.at(sums, (plan.node_of_term[term], text), weights[term] * (1_000_000_000 * n // (1_000 * n + 20 * length[text])))
                for node, (a, b) in enumerate(plan.sums, first_sum):
                    np.add(sums[a], sums[b], out=sums[node])
                scores = np.stack([sums[p].sum(axis=0) for p in plan.parts])
                query, doc = np.nonzero(scores >= floor[:, None])
                pool.append(pa.table({"query": pa.array(query), "doc_id": part.column("doc_id").take(pa.array(doc)), "score": pa.array(scores[query, doc])}))
                waiting += len(query)
                if waiting > _POOL_ROWS:
                    keep_best()
                    waiting = 0
        if pool:
            keep_best()
            yield from pool[0].combine_chunks().to_batches()

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"query long, doc_id {kind}, score long")


def search_all(
    docs: DataFrame,
    queries: DataFrame,
    top: int = TOP,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The best documents for each query: (item_id, rank, doc_id, score).

    Terms are runs of ASCII letters, digits and characters beyond ASCII; the case of ASCII
    letters is ignored.  Scores grow with a term's rarity and its occurrences, held back in
    long documents, and are whole numbers, so that they are the same however the work is
    split.  Only scores above 0 count; equal ones are ranked by ascending id, null last.
    Null and empty texts match nothing, repeated documents each take a rank, and repeated
    queries are answered once."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"), PLAIN_WORDS)
            terms, first = distinct_per_text(words.hashes(), words.first)
            yield pa.RecordBatch.from_arrays([part.column("item_id"), listed(pa.array(terms.view(np.int64)), first)], names=["item_id", "terms"])

    asked = queries.select(F.col(query_id_col).alias("item_id"), F.col(query_text_col).alias("text")).distinct()
    id_kind = asked.schema["item_id"].dataType.simpleString()
    asked = materialize(asked.mapInArrow(distinct_terms, f"item_id {id_kind}, terms array<long>").where(F.size("terms") > 0))
    n_queries, n_held = asked.agg(F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    n_blocks = max(n_queries // BLOCK_QUERIES, n_held // BLOCK_TERMS) + 1
    block = F.pmod(F.xxhash64("item_id", "terms"), F.lit(n_blocks))
    found = None
    for i in range(n_blocks):
        table = asked.where(block == i).toArrow()
        if not len(table) and found is not None:
            continue
        terms = table.column("terms").combine_chunks()
        vocabulary, term = np.unique(terms.flatten().to_numpy().view(np.uint64), return_inverse=True)
        if not len(vocabulary):
            vocabulary = np.zeros(1, dtype=np.uint64)
        sizes = pc.list_value_length(terms).to_numpy()
        plan = mine_shared_sums(np.split(term, np.cumsum(sizes)[:-1]) if len(sizes) else [], len(vocabulary))
        n_docs, n_terms, holders = term_counts(rows, vocabulary)
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
        best = block_scores(rows, vocabulary, weights, plan, n_docs, n_terms, top)
        names = asked.sparkSession.createDataFrame(pa.table({"query": pa.array(range(len(table)), pa.int64()), "item_id": table.column("item_id")}))
        best = materialize(ranked(best, top)).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = best if found is None else found.unionByName(best)
    return found


def ranked(found: DataFrame, top: int) -> DataFrame:
    """The `top` rows of each query with their rank, in two steps, so that no task gets the
    best rows of all tasks for one query."""
    order = F.desc("score"), F.asc_nulls_last("doc_id")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    first = found.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order))).where(F.col("rank") <= top)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= top)
