"""Benchmark items inside documents, by MinHash containment search.

A document contains an item if it holds at least ``share`` of the item's word
shingles, however long the document is. Items are partitioned by size. One
with ``q`` distinct shingles may miss ``q - ceil(share * q)`` of them, so its
sketch is that many of its smallest hashes and one more, and every document
that contains it has at least one hash of the sketch. A partition is passed
over by documents with too few shingles for its smallest item. Documents that
meet a sketch are then compared with the item's whole shingle set.

An item with fewer words than a shingle is one shingle of its own length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.llm.tables import read_table, saved

WORD = re.compile(r"\w+")
#: Shingles of the items that are broadcast at once, up to 16 bytes each.
BLOCK = 2_000_000
#: Leading hash bits that tell most other shingles from those of a sketch.
LEAD = 20
FOUND = "array<struct<item_id:long,shared:int,shingles:int>>"


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        self[word] = xxhash.xxh64_intdigest(word)
        return self[word]


def shingle_hashes(text: str | None, words: WordHashes, length: int) -> np.ndarray:
    """64-bit hashes of all runs of ``length`` words, lower-cased and without punctuation."""
    codes = np.fromiter(map(words.__getitem__, WORD.findall((text or "").lower())), np.uint64)
    n = len(codes) - length + 1
    if n < 1:
        return codes[:0]
    found = codes[:n].copy()
    for i in range(1, length):
        found *= np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
        found += codes[i:i + n]
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(29))


class Partition(NamedTuple):
    """Benchmark items of similar size: their ids, shingle sets and sketches, and the fewest shingles that hold one."""

    ids: list[int]
    sets: list[np.ndarray]
    sketch: np.ndarray
    owner: np.ndarray
    least: int

    @classmethod
    def of(cls, ids: list[int], sets: list[np.ndarray], share: float) -> Partition:
        needed = [math.ceil(share * len(s) - 1e-9) for s in sets]
        sizes = [len(s) - n + 1 for s, n in zip(sets, needed)]
        sketch = np.concatenate([s[:k] for s, k in zip(sets, sizes)])
        order = np.argsort(sketch, kind="stable")
        return cls(ids, sets, sketch[order], np.repeat(np.arange(len(sets)), sizes)[order], min(needed))

    def met(self, maybe: np.ndarray) -> set[int]:
        """Positions of the items whose sketch has one of these hashes."""
        starts, ends = (np.searchsorted(self.sketch, maybe, side) for side in ("left", "right"))
        return {int(self.owner[i]) for a, b in zip(starts, ends) for i in range(a, b)}


class Block:
    """Size partitions that are searched together, by the length of their shingles."""

    def __init__(self, partitions: list[tuple[int, Partition]]):
        self.by_length: dict[int, tuple[np.ndarray, list[Partition]]] = {}
        for length, part in partitions:
            leads, parts = self.by_length.setdefault(length, (np.zeros(1 << LEAD, bool), []))
            leads[part.sketch >> np.uint64(64 - LEAD)] = True
            parts.append(part)

    def inside(self, text: str | None, words: WordHashes, share: float) -> list[dict]:
        """Items that a text contains."""
        found = []
        for length, (leads, parts) in self.by_length.items():
            hashes = shingle_hashes(text, words, length)
            maybe = np.unique(hashes[leads[hashes >> np.uint64(64 - LEAD)]])
            met = [(part, i) for part in parts if len(maybe) and len(hashes) >= part.least for i in part.met(maybe)]
            own = np.unique(hashes) if met else hashes
            for part, i in met:
                wanted = part.sets[i]
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                shared = int((own[at] == wanted).sum())
                if shared >= share * len(wanted) - 1e-9:
                    found.append({"item_id": part.ids[i], "shared": shared, "shingles": len(wanted)})
        return sorted(found, key=lambda item: item["item_id"])


def shingled_items(items: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """Each item's shingle length and sorted distinct shingle hashes, in order of size; items without a word are left out."""

    @F.arrow_udf("struct<length:int,hashes:array<long>>")
    def shingled(texts: pa.Array) -> pa.Array:
        words, rows = WordHashes(), []
        for text in texts.to_pylist():
            length = min(shingle, len(WORD.findall(text.lower())))
            hashes = np.unique(shingle_hashes(text, words, length)) if length else np.empty(0, np.uint64)
            rows.append({"length": length, "hashes": hashes.view(np.int64)})
        return pa.array(rows, pa.struct([("length", pa.int32()), ("hashes", pa.list_(pa.int64()))]))

    rows = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna().distinct()
    sized = rows.select("id", shingled("text").alias("s")).select("id", "s.*").where("length > 0")
    return sized.withColumn("size_class", F.floor(F.log2(F.size("hashes")))).orderBy("length", "size_class", "id")


def item_blocks(items: DataFrame, share: float, shingle: int, id_col: str, text_col: str,
                block: int = BLOCK) -> Iterator[Block]:
    """The benchmark in blocks of ``block`` shingles at most (or one item), read one after another."""
    done, part, key, held = [], [], None, 0

    def closed() -> list[tuple[int, Partition]]:
        return [(key[0], Partition.of([i for i, _ in part], [s for _, s in part], share))] if part else []

    for row in shingled_items(items, shingle, id_col, text_col).toLocalIterator():
        full = held and held + len(row["hashes"]) > block
        if full or key != (row["length"], row["size_class"]):
            done, part, key = done + closed(), [], (row["length"], row["size_class"])
        if full:
            yield Block(done)
            done, held = [], 0
        part.append((row["id"], np.array(row["hashes"], np.int64).view(np.uint64)))
        held += len(row["hashes"])
    if part:
        yield Block(done + closed())


def _contained(block: Broadcast, share: float) -> Callable[[Column], Column]:
    found = pa.list_(pa.struct([("item_id", pa.int64()), ("shared", pa.int32()), ("shingles", pa.int32())]))

    @F.arrow_udf(FOUND)
    def contained(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordHashes()
        for texts in batches:
            yield pa.array([block.value.inside(t.as_py(), words, share) for t in texts], found)

    return contained


def with_items(docs: DataFrame, items: DataFrame, share: float = 0.8, shingle: int = 5, text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", name: str = "items",
               block: int = BLOCK) -> DataFrame:
    """The same rows with the benchmark items that their texts contain.

    ``name`` is an array of ``(item_id, shared, shingles)``: how many of the
    item's distinct shingles the text holds. It is empty for texts without
    any, null and empty texts included. An item of fewer than ``shingle`` words
    is in every text that has these words in a row; one that is null or has no
    word is in none. Documents aren't shuffled. A benchmark of more than
    ``block`` shingles is searched in several passes with one broadcast each,
    and the rows are saved in between. Other columns stay; one called ``name``
    is replaced.
    """
    sc = docs.sparkSession.sparkContext
    found, shared = docs.withColumn(name, F.array().cast(FOUND)), None
    for part in item_blocks(items, share, shingle, item_id_col, item_text_col, block):
        if shared is not None:
            found = saved(found)
        shared = sc.broadcast(part)
        found = found.withColumn(name, F.concat(name, _contained(shared, share)(F.col(text_col))))
    return found


def contamination_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold at least 80 % of a benchmark item's five-word shingles: one row per pair."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = with_items(docs, read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", F.inline("items")).withColumn("containment", F.col("shared") / F.col("shingles"))
