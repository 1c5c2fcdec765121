"""The documents that match each benchmark item best, by a dual-tree search.

Matches are ranked by BM25 in whole numbers: a rare term counts more, and so
does one that a short document repeats. Both sides form trees: items are put in
groups, documents in leaves and branches, and every node holds for each term
the greatest value below it. The product of two nodes bounds the score of any
item below the one with any document below the other. Where that bound is under
the weakest score among the items' best matches so far, the whole batch is
passed over; no match is lost by it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heappushpop
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestar.llm.tables import read_table, stored

#: Bytes of a text with A-Z in lower case and a space for every ASCII character that is neither letter nor digit.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Numbers that a block of items or a branch of documents holds as a matrix at most.
CELLS = 1 << 22
#: Items in a group, leaves in a branch, and documents in a leaf.
GROUP, LEAVES, LEAF = 8, 8, 64
#: Sorts after every id; stands for a null one.
NO_ID = 1 << 63


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(PLAIN).split()


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int | None, Counter]]]:
    """Items as counted terms, in blocks whose items times terms stay under CELLS (or one item)."""
    block, known = [], set()
    for item, text in items.select(F.col(id_col).cast("long"), text_col).distinct().toLocalIterator():
        if counted := Counter(terms_of(text)):
            if block and (len(block) + 1) * len(known | counted.keys()) > CELLS:
                yield block
                block, known = [], set()
            block.append((item, counted))
            known |= counted.keys()
    if block:
        yield block


def term_vectors(docs: DataFrame, places: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``(id, n, terms, times)`` of every document: all its terms' number, and those in ``places`` with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def mapped(batches):
        find = shared.value.get
        for batch in batches:
            sizes, terms, times = [], [np.empty(0, np.int32)], [np.empty(0, np.int32)]
            for text in batch.column(1):
                words = terms_of(text.as_py())
                at = np.fromiter(map(find, words, repeat(-1)), np.int32, len(words))
                found, count = np.unique(at[at >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(found)
                times.append(count.astype(np.int32))
            ends = pa.array(np.cumsum([len(t) for t in terms], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *(pa.ListArray.from_arrays(ends, np.concatenate(v)) for v in (terms, times))],
                names=["id", "n", "terms", "times"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        mapped, "id long, n long, terms array<int>, times array<int>")


class Search:
    """The best ``k`` documents of each item among those added so far."""

    def __init__(self, items: list[dict[int, int]], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
        self.weights, self.n_docs, self.n_terms, self.k = weights, n_docs, n_terms, k
        # Doubles multiply faster and are exact while all sums stay under 2 ** 53.
        highest = 10**6 * int(weights.max()) * max(sum(i.values()) for i in items)
        self.kind = np.float64 if highest < 1 << 53 else np.int64
        # Items with the same heaviest term become neighbours.
        self.order = sorted(range(len(items)), key=lambda i: max(items[i], key=lambda t: (weights[t], t)))
        self.items = np.zeros((len(items), len(weights)), self.kind)
        for row, i in enumerate(self.order):
            self.items[row, list(items[i])] = list(items[i].values())
        self.starts = np.arange(0, len(items), GROUP)
        self.groups = np.maximum.reduceat(self.items, self.starts)
        self.best: list[list[tuple[int, int]]] = [[] for _ in items]
        self.weakest = np.ones(len(items), self.kind)  # a match scores above 0

    def add(self, ids: list[int | None], sizes: list[int], ends: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Add documents; document ``i`` has the terms from ``ends[i]`` to ``ends[i + 1]``."""
        lengths = np.diff(ends)
        doc = np.repeat(np.arange(len(ids)), lengths)
        norm = np.array([25 + 75 * n * self.n_docs // self.n_terms for n in sizes], np.int64)
        times = times.astype(np.int64)
        values = self.weights[terms] * (10**9 * times // (1000 * times + 8 * norm[doc]))
        # Documents with the same heaviest term become neighbours; those without any are left out.
        some = np.flatnonzero(lengths)
        heaviest = terms[np.lexsort((values, doc))[ends[some + 1] - ends[0] - 1]]
        some = some[np.argsort(heaviest, kind="stable")]
        leaf = max(1, min(LEAF, CELLS // len(self.weights) // LEAVES))
        for at in range(0, len(some), leaf * LEAVES):
            rows = some[at:at + leaf * LEAVES]
            branch = np.zeros((leaf * LEAVES, len(self.weights)), self.kind)
            for row, d in enumerate(rows):
                own = slice(ends[d] - ends[0], ends[d + 1] - ends[0])
                branch[row, terms[own]] = values[own]
            self._visit(branch.reshape(LEAVES, leaf, -1), [NO_ID if ids[d] is None else ids[d] for d in rows])

    def _visit(self, branch: np.ndarray, ids: list[int]) -> None:
        leaves = branch.max(axis=1)
        near = self.groups @ leaves.max(axis=0) >= np.minimum.reduceat(self.weakest, self.starts)
        items = np.flatnonzero(np.repeat(near, GROUP)[:len(self.items)])
        near = leaves @ self.items[items].T >= self.weakest[items]
        for n in np.flatnonzero(near.any(axis=1)):
            chosen = items[near[n]]
            scores = branch[n] @ self.items[chosen].T
            for row, i in zip(*np.nonzero(scores >= self.weakest[chosen])):
                self._match(chosen[i], int(scores[row, i]), ids[n * branch.shape[1] + row])

    def _match(self, item: int, score: int, doc: int) -> None:
        best = self.best[item]
        if len(best) < self.k:
            heappush(best, (score, -doc))
        else:
            heappushpop(best, (score, -doc))
        if len(best) == self.k:
            self.weakest[item] = best[0][0]

    def matches(self) -> Iterator[tuple[int, int | None, int]]:
        """``(item, doc, score)`` of all best matches."""
        for row, best in enumerate(self.best):
            for score, doc in best:
                yield self.order[row], None if -doc == NO_ID else -doc, score


def _best_of_block(docs: DataFrame, block: list[tuple[int | None, Counter]], k: int, id_col: str, text_col: str) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    places = {term: at for at, term in enumerate(sorted(set().union(*(terms for _, terms in block))))}
    vectors = stored(term_vectors(docs, places, id_col, text_col))
    n_docs, n_terms = vectors.where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(places), np.int64)
    # One number for each term of the block reaches the driver.
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    for at in range(len(places)):
        weights[at] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(at, 0) + 1)))
    items = [{places[t]: n for t, n in terms.items()} for _, terms in block]
    shared = sc.broadcast((items, weights, n_docs, n_terms, k))
    ids = [item for item, _ in block]

    def searched(batches):
        search = Search(*shared.value)
        for batch in batches:
            if len(batch):
                terms = batch.column(2)
                search.add(batch.column(0).to_pylist(), batch.column(1).to_pylist(), terms.offsets.to_numpy(),
                           terms.flatten().to_numpy(), batch.column(3).flatten().to_numpy())
        if found := list(search.matches()):
            item, doc, score = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array([ids[i] for i in item], pa.int64()),
                                              pa.array(doc, pa.int64()), pa.array(score, pa.int64())],
                                             names=["item", "item_id", "doc_id", "score"])

    found = vectors.mapInArrow(searched, "item int, item_id long, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    # Every task returns k matches an item; these are narrowed down in parts first, so no task ranks them all.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(256))
    for keys in (["item", part], ["item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def best_matches(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of every item: ``(item_id, rank, doc_id, score)``.

    Ranks count from 1; equal scores are ordered by document id, null ids last.
    Only scores above 0 count, so an item may have fewer documents or, as with
    a null or empty text, none. Repeated item rows count once; items that share
    an id but not the text are ranked each on its own. Repeated documents are
    ranked each. Items are searched in blocks of bounded size, for each of which
    all documents are read once. Other columns are ignored.
    """
    found = [stored(_best_of_block(docs, block, k, id_col, text_col))
             for block in item_blocks(items, item_id_col, item_text_col)]
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in found:
        out = out.unionByName(part)
    return out


def search_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents for every item of the benchmark."""
    return best_matches(read_table(spark, source_dir, "documents").select("doc_id", "text"),
                        read_table(spark, source_dir, "benchmark"))
