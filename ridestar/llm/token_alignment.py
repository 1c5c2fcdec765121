"""Which tokens of one vocabulary stand for which tokens of another.

A text is tokenised twice. Where both sides end a token at the same byte, and
the next tokens both begin with a space, lies an anchor; anchors cut the text
into short windows, mostly one word each. A window's alignment depends on its
token ids alone, so it is worked out once and looked up afterwards by the two
id tuples. Inside a window, the places where both sides end a token cut the
tokens into groups, and all tokens of a group are linked with each other.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridestar.llm.bpe import LONGEST, BpeEncoder, byte_characters, default_tokenizer, read_vocabulary
from ridestar.llm.tables import read_table, stored

#: Bytes of id tuples and alignments that a worker remembers.
REMEMBERED_BYTES = 200_000_000
#: Commonest pairs whose counts every worker gets; 16 bytes each.
COMMON_PAIRS = 500_000
#: Links of a group that are listed one by one.
MOST_PAIRS = 1_000


def byte_level_strings(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token, by id."""
    codes = byte_characters()
    return [bytes(codes[c] for c in tokenizer.id_to_token(i)) if all(c in codes for c in tokenizer.id_to_token(i))
            else tokenizer.id_to_token(i).encode() for i in range(tokenizer.get_vocab_size())]


def piece_strings(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece, by id."""
    return [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(pieces.get_piece_size())]


class Window(NamedTuple):
    """An aligned window: its groups as text and number, and its links as pairs of ids with their numbers."""

    groups: str
    n_groups: int
    pairs: bytes
    times: bytes


def linked(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """All pairs of two groups' ids as ``a << 32 | b``, and how often each counts."""
    if len(a) == len(b) == 1:
        return [a[0] << 32 | b[0]], [1]
    if len(a) * len(b) <= MOST_PAIRS:
        return [x << 32 | y for x in a for y in b], [1] * (len(a) * len(b))
    # Repeated ids are counted first, so a long group takes no more than its different pairs.
    (a, n), (b, o) = ((list(c), list(c.values())) for c in (Counter(a), Counter(b)))
    return [x << 32 | y for x in a for y in b], [i * k for i in n for k in o]


def align(a: list[int], b: list[int], lengths_a: list[int], lengths_b: list[int]) -> Window:
    """Align two id sequences over the same bytes; ``lengths`` are the tokens' bytes."""
    if len(a) == 1 or len(b) == 1:  # then no place inside is shared
        pairs, times = linked(a, b)
        return Window(f"{','.join(map(str, a))}|{','.join(map(str, b))}", 1, array("q", pairs).tobytes(), array("q", times).tobytes())
    groups, pairs, times = [], array("q"), array("q")
    i = j = k = m = ahead = 0  # ahead: bytes by which a is ahead of b
    while k < len(a) or m < len(b):
        if ahead <= 0:
            ahead += lengths_a[k]
            k += 1
        else:
            ahead -= lengths_b[m]
            m += 1
        if not ahead:
            own_a, own_b = a[i:k], b[j:m]
            groups.append(f"{','.join(map(str, own_a))}|{','.join(map(str, own_b))}" if k - i + m - j > 2 else f"{a[i]}|{b[j]}")
            found, n = linked(own_a, own_b)
            pairs.extend(found)
            times.extend(n)
            i, j = k, m
    return Window(";".join(groups), len(groups), pairs.tobytes(), times.tobytes())


class Aligned(NamedTuple):
    """An aligned text; ``pairs`` are its different links, ``a << 32 | b``, and ``times`` how often each stands in it."""

    n_a: int
    n_b: int
    n_groups: int
    groups_sha256: str
    pairs: np.ndarray
    times: np.ndarray


NOTHING = Aligned(0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))


def id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


def parts(values: bytes, cuts: list[int]) -> list[bytes]:
    return [values[i:k] for i, k in zip([0, *cuts], [*cuts, len(values)])]


class Aligner:
    """Aligns texts between a byte-level vocabulary and a piece vocabulary."""

    def __init__(self, vocabulary: bytes, model: bytes):
        self.encoder = BpeEncoder(vocabulary, id_bytes)
        self.encoder.tokenizer.encode_special_tokens = True
        self.encoder.added = []  # their strings are plain text here
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.sides = []
        for strings in (byte_level_strings(self.encoder.tokenizer), piece_strings(self.pieces)):
            self.sides.append((strings, np.array([len(s) for s in strings]), np.array([s[:1] == b" " for s in strings])))
        self.lengths = [side[1].tolist() for side in self.sides]
        self.known: dict[tuple[bytes, bytes], Window] = {}
        self.held = 0

    def _window(self, key: tuple[bytes, bytes]) -> Window:
        a, b = (array("i", ids).tolist() for ids in key)
        found = align(a, b, *([lengths[i] for i in ids] for lengths, ids in zip(self.lengths, (a, b))))
        if len(a) + len(b) <= LONGEST:
            if self.held > REMEMBERED_BYTES:
                self.known.clear()
                self.held = 0
            self.known[key] = found
            self.held += 400 + sum(map(len, key)) + len(found.groups) + 2 * len(found.pairs)
        return found

    def aligned(self, text: str | None) -> Aligned:
        """A text's alignment; nothing if it is null or empty, or if a vocabulary can't give its bytes."""
        if not text:
            return NOTHING
        a = np.frombuffer(b"".join(self.encoder.parts(" " + text)), np.int32)
        b = np.array(self.pieces.encode(text), np.int32)
        whole = (" " + text).encode()
        if any(b"".join(map(strings.__getitem__, ids.tolist())) != whole for (strings, *_), ids in zip(self.sides, (a, b))):
            return NOTHING
        ends, marked = [], []
        for (_, lengths, spaced), ids in zip(self.sides, (a, b)):
            ends.append(np.cumsum(lengths[ids]))
            marked.append(np.flatnonzero(spaced[ids[1:]]))
        _, at_a, at_b = np.intersect1d(ends[0][marked[0]], ends[1][marked[1]], assume_unique=True, return_indices=True)
        keys = zip(*(parts(ids.tobytes(), (4 * own[at] + 4).tolist()) for ids, own, at in zip((a, b), marked, (at_a, at_b))))
        known = self.known.get
        groups, numbers, pairs, times = zip(*[known(key) or self._window(key) for key in keys])
        different, place = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_inverse=True)
        total = np.zeros(len(different), np.int64)
        np.add.at(total, place, np.frombuffer(b"".join(times), np.int64))
        return Aligned(len(a), len(b), sum(numbers), hashlib.sha256(";".join(groups).encode()).hexdigest(), different, total)


@lru_cache(maxsize=1)
def worker_aligner(vocabulary: bytes, model: bytes) -> Aligner:
    """An aligner that a worker process keeps from task to task, with the windows it has seen."""
    return Aligner(vocabulary, model)


def align_texts(docs: DataFrame, bytes_path: str, pieces_path: str, text_col: str = "text", name: str = "aligned") -> DataFrame:
    """The same rows with a structure ``name``: the numbers of tokens and groups, a checksum of the groups, and the links.

    Side A encodes a space and the text with the byte-level vocabulary, side B
    the text with the piece vocabulary, which adds the space. ``pairs`` are the
    different linked ids, ``a << 32 | b``, and ``times`` how often each pair is
    linked. Null and empty texts, and those whose bytes a vocabulary doesn't
    give back, have no tokens. Other columns stay; one called ``name`` is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((read_vocabulary(bytes_path), read_vocabulary(pieces_path)))
    kind = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string()),
                      ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])

    @F.arrow_udf("n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>")
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = worker_aligner(*shared.value)
        for texts in batches:
            found = [aligner.aligned(t.as_py()) for t in texts]
            ends = pa.array(np.cumsum([0, *(len(f.pairs) for f in found)], dtype=np.int32))
            lists = [pa.ListArray.from_arrays(ends, np.concatenate([NOTHING.pairs, *(getattr(f, c) for f in found)])) for c in ("pairs", "times")]
            plain = [pa.array([f[i] for f in found], kind.field(i).type) for i in range(4)]
            yield pa.StructArray.from_arrays([*plain, *lists], fields=list(kind))

    return docs.withColumn(name, aligned(F.col(text_col)))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, count, best)``: rows that link a pair, and whether no other pair with the same A id has more."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
                    .withColumn("a", F.shiftright("pair", 32)))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    return stored(counts.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best")))


def score_links(aligned: DataFrame, common: int = COMMON_PAIRS) -> DataFrame:
    """``aligned``, with columns ``pairs`` and ``times``, plus ``n_links``, ``n_best`` and ``count_sum``.

    A link's count is the number of rows that have its pair. ``n_best`` counts
    links whose count is the highest of their A id, ties included;
    ``count_sum`` adds up the counts of all links. Counts of the ``common``
    commonest pairs are looked up by the workers; only the rarer links are
    shuffled to theirs.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()))
    counts = pair_counts(rows)
    # At most ``common`` rows reach the driver.
    top = counts.orderBy(F.col("count").desc(), "pair").limit(common).toArrow().sort_by("pair")
    shared = rows.sparkSession.sparkContext.broadcast(tuple(top.column(c).to_numpy() for c in ("pair", "count", "best")))
    kind = pa.struct([("n_links", pa.int64()), ("n_best", pa.int64()), ("count_sum", pa.int64()),
                      ("rare", pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())])))])

    def scored(pairs: pa.Array, times: pa.Array) -> pa.Array:
        known, count, best = shared.value
        out = []
        for own, n in zip(pairs, times):
            own, n = own.values.to_numpy(), n.values.to_numpy()
            at = np.minimum(np.searchsorted(known, own), max(0, len(known) - 1))
            met = known[at] == own if len(known) else np.zeros(len(own), bool)
            held, times_met = at[met], n[met]
            out.append({"n_links": int(n.sum()), "n_best": int(times_met[best[held]].sum()), "count_sum": int((times_met * count[held]).sum()),
                        "rare": [{"pair": p, "times": t} for p, t in zip(own[~met].tolist(), n[~met].tolist())]})
        return pa.array(out, kind)

    found = stored(rows.withColumn("_found", F.arrow_udf(
        scored, "n_links long, n_best long, count_sum long, rare array<struct<pair:long,times:long>>")("pairs", "times")))
    rest = (found.select("_row", F.inline("_found.rare")).join(counts, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("count")).alias("_sum")))
    return found.join(rest, "_row", "left").select(
        *aligned.columns, "_found.n_links", (F.col("_found.n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("_found.count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"))


def alignment_table(spark: SparkSession, source_dir: str, bytes_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """Alignment of every document between the two vocabularies, and how common its links are in the corpus."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = align_texts(docs, bytes_path or default_tokenizer("byte_bpe_50k.json"), pieces_path or default_tokenizer("piece_bpe_32k.model"))
    links = score_links(found.select("doc_id", "aligned.*"))
    return links.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
