"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits; a bit is 1 if over half of the document's word
shingles have it set in their hash. Cut into blocks, two fingerprints that
differ in at most ``max_bits`` bits agree in all blocks but ``max_bits``, so
joining on every choice of agreeing blocks finds each such pair; its distance
is then checked bit by bit.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.operators.graph import connected_groups
from ridestar.llm.tables import read_table, saved

SEED = 42
#: Shingles whose bits are counted at once; bounds memory for very long texts.
CHUNK = 1 << 17


def fingerprint(text: str | None, shingle: int) -> int:
    """Unsigned 64-bit SimHash of a text; 0 for a text without words.

    A-Z are lower-cased; words are separated by ASCII white space; a text of
    fewer words than ``shingle`` is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if n > 1 else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(64, dtype=np.int64)
    while len(part := np.fromiter(islice(hashes, CHUNK), dtype="<u8")):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, print, text_hash)`` per row; ``print`` is the fingerprint as a signed long."""

    def mapped(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64)), batch.column(2)],
                                             names=["id", "print", "text_hash"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("text_hash"))
    return rows.mapInArrow(mapped, "id long, print long, text_hash long")


def _masks(blocks: int, max_bits: int) -> list[int]:
    """Signed masks over 64 bits, one for each choice of blocks that agree."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    sums = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in sums]


def _keys(prints: DataFrame, masks: list[int]) -> DataFrame:
    masked = F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])
    return prints.select("print", F.posexplode(masked).alias("choice", "key"))


def close_prints(prints: DataFrame, max_bits: int = 2, crowded: int = 256) -> DataFrame:
    """All pairs ``(a, b)`` of distinct fingerprints at most ``max_bits`` apart.

    ``prints`` holds each fingerprint once. Keys cover ``max_bits + 2``
    blocks. A key shared by more than ``crowded`` fingerprints (many edits of
    one text) isn't compared pair by pair: its fingerprints get keys over 16
    blocks instead, where ``max_bits`` blocks of 4 bits are free, so that a key
    holds no more than ``2 ** (4 * max_bits)``. Two fingerprints whose shared
    keys are all crowded both take part there, so no pair is lost.
    """
    keys = _keys(prints, _masks(max_bits + 2, max_bits))
    full = saved(keys.groupBy("choice", "key").count().where(F.col("count") > crowded).select("choice", "key"))
    plain = keys.join(full, ["choice", "key"], "left_anti").select("print", "choice", "key")
    dense = keys.join(full, ["choice", "key"], "left_semi").select("print").distinct()
    fine = _keys(dense, _masks(16, max_bits)).withColumn("choice", -1 - F.col("choice"))
    both = plain.union(fine)
    a, b = (both.withColumnRenamed("print", side) for side in "ab")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (a.join(b, ["choice", "key"]).where((F.col("a") < F.col("b")) & (apart <= max_bits))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document: ``(doc_id, fingerprint, component_id, text_hash, head)``.

    One row per input row, repeated rows included; ``text_hash``, the text's
    XXH64, tells rows with the same id apart. ``component_id`` is the
    smallest id reachable over links of at most ``max_bits`` differing bits,
    the row's own included; null ids are passed over, and a group with null
    ids alone has a null component. ``head``, a fingerprint of the group as a
    signed long, tells groups apart even if they share ids. Texts that are null, empty or white space
    have fingerprint zero and link like any other. Other columns are ignored.
    """
    rows = saved(fingerprints(docs, id_col, text_col, shingle))
    prints = saved(rows.groupBy("print").agg(F.min("id").alias("least")))
    heads = connected_groups(close_prints(prints.select("print"), max_bits))
    grouped = saved(prints.join(heads.withColumnRenamed("node", "print"), "print", "left")
                    .withColumn("head", F.coalesce("head", "print")))
    least = saved(grouped.groupBy("head").agg(F.min("least").alias("component_id")))
    found = saved(grouped.join(least, "head").select("print", "component_id", "head"))
    return rows.join(found, "print").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id",
        "text_hash", "head")


def near_duplicate_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    return near_duplicates(read_table(spark, source_dir, "documents"), shingle=3, max_bits=2).drop("head")
