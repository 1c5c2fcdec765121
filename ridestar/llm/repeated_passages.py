"""Removal of passages that stand in more than one place of a corpus.

A window is a run of consecutive words. Its minimiser is the least hash among
the shorter runs inside it, so equal windows have equal minimisers wherever
they stand. Neighbouring windows mostly share theirs; together they travel as
one packed string to the minimiser's bucket, instead of one by one. There the
windows are sorted, and neighbours that are equal mark each other as repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.llm.decontamination import WordHashes
from ridestar.llm.tables import read_table, stored

#: Words in the runs whose hashes are compared for the least.
SHORT = 5
#: Windows that one packed string holds at most.
MOST_WINDOWS = 512
#: Leading bits of minimisers in the filter, which takes 2 ** (FILTER_BITS - 3) bytes however large the corpus is.
FILTER_BITS = 27


def over_runs(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    covered = 1
    while 2 * covered <= width:
        values = pick(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return pick(values[:-rest], values[rest:]) if rest else values


def short_runs(words: list[bytes], known: WordHashes) -> np.ndarray:
    """Hashes of all runs of SHORT words."""
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = len(codes) - SHORT + 1
    found = codes[:n].copy()
    for i in range(1, SHORT):
        found *= np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
        found += codes[i:i + n]
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(29))


def repeated_filter(texts: DataFrame, window: int) -> np.ndarray:
    """A bit for the leading bits of every minimiser that stands in two places or more.

    What it lets through by chance costs only a longer way; nothing repeated is
    held back.
    """
    width = window - SHORT + 1

    def minimisers(batches):
        known = WordHashes()
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in batch.column(0):
                if len(words := text.as_py().encode().split()) >= window:
                    runs = short_runs(words, known)
                    edge = np.zeros(width - 1, np.uint64)
                    # A run is the minimiser of a window around it if the greatest of their minimisers is the run itself.
                    around = over_runs(np.concatenate([edge, over_runs(runs, width, np.minimum), edge]), width, np.maximum)
                    found.append(runs[runs == around])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["minimiser"])

    twice = texts.select("text").mapInArrow(minimisers, "minimiser long").groupBy("minimiser").count().where("count > 1")
    place = F.shiftrightunsigned("minimiser", 64 - FILTER_BITS)
    cells = twice.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 AS int)))").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
    return bits


def packed_windows(texts: DataFrame, window: int) -> DataFrame:
    """``(key, start, minimiser, packed, string_id)``: neighbouring windows with one minimiser as one string.

    ``start`` is the first word's place in the text and ``string_id`` a 128-bit
    hash of the string. Windows that the filter knows to be unique are left out.
    """
    shared = texts.sparkSession.sparkContext.broadcast(repeated_filter(texts, window))

    def packed(batches):
        known, bits = WordHashes(), shared.value
        for batch in batches:
            owners, starts, values, strings = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                if len(words := text.as_py().encode().split()) < window:
                    continue
                least = over_runs(short_runs(words, known), window - SHORT + 1, np.minimum)
                cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
                firsts, lasts = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(least)]])
                place = least[firsts] >> np.uint64(64 - FILTER_BITS)
                maybe = (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
                for first, last in zip(firsts[maybe].tolist(), lasts[maybe].tolist()):
                    for a in range(first, last, MOST_WINDOWS):
                        owners.append(row)
                        starts.append(a)
                        values.append(least[first])
                        strings.append(b" ".join(words[a:min(last, a + MOST_WINDOWS) + window - 1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(starts, pa.int32()),
                 pa.array(np.array(values, np.uint64).view(np.int64)), pa.array(strings, pa.binary()),
                 pa.array(map(xxhash.xxh3_128_digest, strings), pa.binary())],
                names=["key", "start", "minimiser", "packed", "string_id"])

    return texts.select("key", "text").mapInArrow(
        packed, "key binary, start int, minimiser long, packed binary, string_id binary")


def windows_in(packed: bytes, window: int) -> list[bytes]:
    """All windows of a packed string, in order."""
    spaces = np.flatnonzero(np.frombuffer(packed, np.uint8) == 32).tolist()
    return [packed[a:b] for a, b in zip([0, *(s + 1 for s in spaces)], [*spaces, len(packed)][window - 1:])]


def repeated_in(strings: list[tuple[bytes, bytes, int]], window: int) -> Iterator[tuple[bytes, int, int]]:
    """``(string_id, begin, end)``: word ranges under repeated windows, of strings ``(string_id, packed, times)``."""
    placed = sorted((w, s, at) for s, (_, packed, _) in enumerate(strings) for at, w in enumerate(windows_in(packed, window)))
    marked = []
    for _, equal in groupby(placed, key=lambda p: p[0]):
        first, *others = equal
        if others or strings[first[1]][2] > 1:
            marked += [p[1:] for p in (first, *others)]
    begin = end = owner = None
    for s, at in sorted(marked):
        if s == owner and at <= end:
            end = at + window
            continue
        if owner is not None:
            yield strings[owner][0], begin, end
        owner, begin, end = s, at, at + window
    if owner is not None:
        yield strings[owner][0], begin, end


RANGES = "string_id binary, begin int, end int"


def _ranges(rows: list[tuple[bytes, int, int]]) -> pa.RecordBatch:
    ids, begins, ends = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(begins, pa.int32()), pa.array(ends, pa.int32())],
                                      names=["string_id", "begin", "end"])


def _sorted_buckets(strings: DataFrame, window: int) -> DataFrame:
    """Repeated ranges of strings whose buckets fit in memory."""

    def counted(batches):
        held, bucket = [], None
        for batch in batches:
            for minimiser, *string in zip(*(c.to_pylist() for c in batch.columns)):
                if minimiser != bucket and len(held) >= 1_000:  # whole buckets only
                    yield _ranges(list(repeated_in(held, window)))
                    held = []
                bucket = minimiser
                held.append(tuple(string))
        yield _ranges(list(repeated_in(held, window)))

    return strings.repartition("minimiser").sortWithinPartitions("minimiser").select(
        "minimiser", "string_id", "packed", "count").mapInArrow(counted, RANGES)


def _single_windows(strings: DataFrame, window: int) -> DataFrame:
    """The same for strings of crowded buckets: their windows are dealt out one by one, by 128-bit hashes."""

    def cut(batches):
        for batch in batches:
            for string, packed, times in zip(*(c.to_pylist() for c in batch.columns)):
                digests = [xxhash.xxh3_128_digest(w) for w in windows_in(packed, window)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([string] * len(digests), pa.binary()), pa.array(range(len(digests)), pa.int32()),
                     pa.array(digests, pa.binary()), pa.array([times] * len(digests), pa.int64())],
                    names=["string_id", "begin", "digest", "times"])

    windows = stored(strings.select("string_id", "packed", "count").mapInArrow(
        cut, "string_id binary, begin int, digest binary, times long"))
    twice = windows.groupBy("digest").agg(F.sum("times").alias("n")).where("n > 1").select("digest")
    return windows.join(twice, "digest").select("string_id", "begin", (F.col("begin") + window).alias("end"))


def repeated_ranges(texts: DataFrame, window: int, crowded: int) -> DataFrame:
    """``(key, ranges)``: for each text with repeated windows the word ranges that these cover.

    ``texts`` has a row ``(key, text)`` for every place where a text stands.
    Buckets of more than ``crowded`` different strings are split.
    """
    packed = stored(packed_windows(texts, window))
    full = stored(packed.select("minimiser", "string_id").distinct().groupBy("minimiser").count()
                  .where(F.col("count") > crowded).select("minimiser"))
    strings = packed.groupBy("minimiser", "string_id", "packed").count()
    found = stored(_sorted_buckets(strings.join(full, "minimiser", "left_anti"), window).unionByName(
        _single_windows(strings.join(full, "minimiser", "left_semi"), window)))
    places = stored(packed.select("key", "start", "string_id").distinct())
    return places.join(found, "string_id").groupBy("key").agg(F.collect_set(
        F.struct((F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))).alias("ranges"))


def remove_repeated_passages(docs: DataFrame, window: int = 35, text_col: str = "text", name: str = "passages",
                             crowded: int = 20_000) -> DataFrame:
    """The same rows with a structure ``name``: ``(n_words, n_removed, kept)``.

    ``kept`` has the text's words, joined by single spaces, without those under
    a window of ``window`` words that also starts anywhere else in the column,
    the same text included. All occurrences go, also the first; repeated rows
    repeat each other. Words are separated by ASCII white space and compared as
    they are. Null texts, empty ones and those shorter than a window lose
    nothing. Other columns stay; one called ``name`` is replaced.
    """
    if window < SHORT:
        raise ValueError(f"a window needs at least {SHORT} words")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.drop(name).select(F.struct("*").alias("row"), text.alias("text"), F.unhex(F.md5(text)).alias("key"))
    found = stored(repeated_ranges(rows.select("key", "text"), window, crowded))

    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, ranges):
            words = text.as_py().encode().split()
            kept, done = [], 0
            for r in sorted(own.as_py() or (), key=lambda r: r["begin"]):
                kept += words[done:r["begin"]]
                done = max(done, r["end"])
            kept += words[done:]
            out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    removed = F.arrow_udf(cut, "n_words long, n_removed long, kept string")
    return rows.join(found, "key", "left").select("row.*", removed("text", "ranges").alias(name))


def passage_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that stand anywhere else, as counts and a checksum."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = remove_repeated_passages(docs)
    return found.select("doc_id", "passages.n_words", "passages.n_removed", F.sha2("passages.kept", 256).alias("kept_sha256"))
